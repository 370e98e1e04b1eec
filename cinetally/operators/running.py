"""Running aggregates per key, in a given order, spread over range partitions.

A running value per key is usually a window partitioned by the key, which sends every row
of one key to one task: an account or a title holding a third of all rows would then be
a third of the job in a single task. Here the rows are range-partitioned on
``(key, *order)`` instead, so a large key spans many partitions:

1. each (key, partition) chunk computes its own running value with a window;
2. each chunk's total is combined over the key's earlier chunks, with a window over the
   per-chunk summaries (at most one row per key and partition);
3. the carried value is joined back and combined with the chunk's own running value.

Only a chunk's first and last key can continue into another chunk, so steps 2 and 3
concern at most two keys per chunk: their tables are bounded by the number of partitions,
whatever the data size, and are broadcast. No task holds more than one range partition of
rows, and the rows are shuffled only by the range sort and the in-chunk window. The chunked rows are checkpointed,
so the per-row table and the chunk summaries agree on the chunks even when a task is
retried, and a lost executor costs a re-read rather than a new range sort.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinetally.session import materialize


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


# For each supported aggregate: the window function and how two partial values combine.
COMBINERS: dict[str, tuple[Callable[[str], Column], Callable[[Column, Column], Column]]] = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, _sum),
}


def running_aggregate(
    rows: DataFrame,
    key: str,
    order: list[str],
    value: str | list[str],
    how: str,
    partitions: int | None = None,
    before: str | list[str] = "before",
    after: str | list[str] = "after",
) -> DataFrame:
    """Add ``before`` and ``after``: ``how`` of ``value`` over the key's earlier rows, and through this row.

    ``how`` is ``"min"`` or ``"max"`` (null before a key's first row) or ``"sum"`` (0 before it).
    ``order`` should tell a key's rows apart; rows equal in ``(key, *order)`` are taken
    in any order. ``partitions`` is the number of range partitions, by default
    ``spark.sql.shuffle.partitions``. Several values are followed in one pass if ``value``, ``before``
    and ``after`` are lists.
    """
    values, befores, afters = ([x] if isinstance(x, str) else x for x in (value, before, after))
    window_function, combine = COMBINERS[how]
    count = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    placed = rows.repartitionByRange(count, key, *order).withColumn("_chunk", F.spark_partition_id())
    if partitions:
        placed = placed.repartition(partitions, key, "_chunk")
    earlier_rows = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    rows_so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    local = {}
    for i, v in enumerate(values):
        local[f"_local_before_{i}"] = window_function(v).over(earlier_rows)
        local[f"_local_after_{i}"] = window_function(v).over(rows_so_far)
    chunked = materialize(placed.withColumns(local))
    spanning = _keys_spanning_chunks(chunked, key)
    crossing = chunked.join(F.broadcast(spanning), chunked[key].eqNullSafe(spanning["_span_key"]))
    chunks = crossing.groupBy(key, "_chunk").agg(*[window_function(v).alias(f"_chunk_total_{i}") for i, v in enumerate(values)])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        F.col(key).alias("_carried_key"),
        F.col("_chunk").alias("_carried_chunk"),
        *[window_function(f"_chunk_total_{i}").over(earlier).alias(f"_carried_{i}") for i in range(len(values))],
    ).where(reduce(or_, [F.col(f"_carried_{i}").isNotNull() for i in range(len(values))]))
    # At most one key continues into each chunk, so there is at most one carried row per
    # chunk: bounded by the partition count, it is broadcast and the rows stay in place.
    joined = chunked.join(
        F.broadcast(carried),
        chunked[key].eqNullSafe(carried["_carried_key"])
        & (chunked["_chunk"] == carried["_carried_chunk"]),
        "left",
    )
    running = {}
    for i, (name_before, name_after) in enumerate(zip(befores, afters)):
        running[name_before] = combine(F.col(f"_carried_{i}"), F.col(f"_local_before_{i}"))
        running[name_after] = combine(F.col(f"_carried_{i}"), F.col(f"_local_after_{i}"))
    carried_columns = [f"_carried_{i}" for i in range(len(values))]
    return joined.withColumns(running).drop("_chunk", *local, *carried_columns, "_carried_key", "_carried_chunk")


def _keys_spanning_chunks(chunked: DataFrame, key: str) -> DataFrame:
    """``_span_key``: the keys whose rows lie in more than one chunk.

    Chunks hold disjoint, ordered ranges of ``(key, *order)``, so a key continues into
    the next non-empty chunk exactly when it is this chunk's last key and that chunk's
    first. One grouped pass gives each chunk's ends (one row per chunk) and a window over
    those rows compares neighbours. Keys compare with nulls first, as the range order does.
    """
    position = F.struct(F.col(key).isNotNull().alias("present"), F.col(key).alias("key"))
    ends = chunked.groupBy("_chunk").agg(
        F.min(position).alias("_first"), F.max(position).alias("_last")
    )
    following = F.lead("_first").over(Window.orderBy("_chunk"))
    return (
        ends.select(F.col("_last"), following.alias("_next_first"))
        .where(F.col("_last") == F.col("_next_first"))
        .select(F.col("_last.key").alias("_span_key"))
        .distinct()
    )
