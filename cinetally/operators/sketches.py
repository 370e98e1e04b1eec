"""Bounded-memory estimates of like counts and distinct counts.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), which is
  insensitive to duplicates and merges partial sketches per task.
* Per-key counts use a count-min sketch built as a plain Spark aggregate: every row
  adds one to ``depth`` cells ``(row, xxhash64(row, key) mod width)``. The aggregate is
  partially computed per task, so each task holds at most ``depth * width`` counters
  whatever the number of keys, and the finished sketch has that many rows at most. That
  size is fixed by the parameters, not by the data, which is what makes broadcasting the
  sketch to the lookup safe. An estimate never undercounts; with width ``w`` it
  overcounts by more than ``N * e / w`` with probability at most ``exp(-depth)`` per key.
* Heavy hitters (keys holding at least a share ``phi`` of all rows) come from Spark's
  ``approx_top_k``, whose size depends on ``phi`` alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.session import materialize

DEFAULT_DEPTH = 5
DEFAULT_WIDTH = 1 << 15
# Relative standard deviation of HyperLogLog++ estimates; 0.5% keeps a 2% error
# bound at four standard deviations.
DEFAULT_RSD = 0.005


def _buckets(key: Column, depth: int, width: int) -> Column:
    return F.array(
        *[F.pmod(F.xxhash64(F.lit(row), key), F.lit(width)).cast("int") for row in range(depth)]
    )


def _cells_and_keys(df: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    """The sketch's cells as ``row, bucket, n``, and each distinct key once, as row -1, from one pass over ``df``."""
    buckets = F.transform(
        _buckets(F.col(key), depth, width), lambda b, row: F.struct(row.alias("row"), b.alias("bucket"), F.lit(None).cast("string").alias("key"))
    )
    itself = F.struct(F.lit(-1).alias("row"), F.lit(0).alias("bucket"), F.col(key).cast("string").alias("key"))
    return (
        df.select(F.inline(F.concat(buckets, F.array(itself))))
        .groupBy("row", "bucket", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_min_sketch(
    df: DataFrame, key: str, depth: int = DEFAULT_DEPTH, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """The sketch of ``key`` over ``df`` as ``row, bucket, n`` (only non-empty cells)."""
    return _cells_and_keys(df, key, depth, width).where("row >= 0").select("row", "bucket", "n")


def estimate_counts(
    df: DataFrame, key: str, depth: int = DEFAULT_DEPTH, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """One row per distinct ``key`` (a string) of ``df`` with ``estimate``, its count-min estimate."""
    counted = materialize(_cells_and_keys(df, key, depth, width))
    cells = counted.where("row >= 0").select("row", "bucket", "n")
    keys = counted.where("row = -1").select(F.col("key").alias(key))
    return (
        keys.select(key, F.posexplode(_buckets(F.col(key), depth, width)).alias("row", "bucket"))
        .join(F.broadcast(cells), ["row", "bucket"])
        .groupBy(key)
        .agg(F.min("n").alias("estimate"))
    )


def heavy_hitters(df: DataFrame, key: str, phi: float, spare: int = 20) -> DataFrame:
    """Keys whose estimated count reaches ``phi * N``, with the estimate, in one pass.

    At most ``1 / phi`` keys can hold that share. The sketch tracks ``spare`` times as many, which
    keeps its error well below ``phi * N / 2``.
    """
    most = math.ceil(1 / phi)
    top = F.expr(f"approx_top_k(`{key}`, {most}, {spare * most})")
    return (
        df.agg(F.count(key).alias("total"), top.alias("top"))
        .select("total", F.inline("top"))
        .where(F.col("count") >= phi * F.col("total"))
        .select(F.col("item").alias(key), F.col("count").alias("estimate"))
    )


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row with the estimated number of distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))
