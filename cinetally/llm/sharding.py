"""Stable shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. When shards are appended, a key
either stays or moves into a new shard, and only the share that the new shards need moves. No
table of ranges or ring points is kept.

The walk: a key that sits in shard ``b`` leaves it when the number of shards grows past
``(b + 1) / r``, where ``r`` is a random number in (0, 1] drawn from the key and ``b``. The last
stop below the number of shards is the key's shard. The draws come from ``xxhash64``.

Defined results for odd rows: null keys share one shard; equal keys share theirs; a null text
has no bytes, so its size is 1 and its checksum 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinetally.session import materialize

#: Stops walked in the first pass. The expected number is the logarithm of the shard count; the
#: rare key that needs more goes on in a second pass, which can take as many as there are shards.
USUAL_STOPS = 48


def _draw(key: Column, at: Column) -> Column:
    """A number in (0, 1] that depends on the key and the stop."""
    bits = F.shiftrightunsigned(F.xxhash64(key, at), 11)
    return (bits.cast("double") + 1) / F.lit(float(1 << 53))


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards - 1``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    last = F.lit(shards).cast("double")

    def walk(start: Column, stops: int) -> Column:
        def step(state: Column, _: Column) -> Column:
            following = F.least(last, F.floor((state["next"] + 1) / _draw(key, state["next"])).cast("double"))
            moved = F.struct(state["next"].alias("at"), following.alias("next"))
            return F.when(state["next"] < last, moved).otherwise(state)

        return F.aggregate(F.sequence(F.lit(1), F.lit(stops)), start, step)

    start = F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("next"))
    end = walk(start, min(shards, USUAL_STOPS))
    if shards > USUAL_STOPS:
        end = F.transform(F.array(end), lambda s: F.when(s["next"] < last, walk(s, shards)).otherwise(s))[0]
    return end["at"].cast("int")


def add_slots(rows: DataFrame, shard_col: str, order: list[str], slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the given order.

    Rows are range-partitioned on shard and order, so a large shard spans many tasks. Only the
    first position and the row count of each shard in each partition are gathered: at most a row
    for each partition and each shard, which is why that table may be broadcast.
    """
    placed = materialize(rows.repartitionByRange(shard_col, *order).sortWithinPartitions(shard_col, *order))
    placed = placed.withColumn("_part", F.spark_partition_id()).withColumn(
        "_position", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    runs = placed.groupBy(shard_col, "_part").agg(F.min("_position").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    return (
        placed.join(F.broadcast(runs), [shard_col, "_part"])
        .withColumn(slot_col, F.col("_before") + F.col("_position") - F.col("_first"))
        .select(*rows.columns, slot_col)
    )


def shard_documents(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each document goes: ``<id_col>, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's length in UTF-8 bytes plus one for its end. ``grown_shard`` is the
    shard after one more has been appended.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    placed = add_slots(rows, "shard", [id_col, "text_crc32", "size"])
    return placed.select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard")
