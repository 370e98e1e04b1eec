"""Keyed output tables for streams: an upsert log partitioned by micro-batch.

Without a table format that supports ``MERGE``, a stream keeps a keyed table current by
appending each micro-batch's changed rows under ``batch_id=<n>`` and reading the table
as "the latest row per key". Writing a batch replaces its own folder, so a micro-batch
that Spark replays after a failure rewrites the same rows instead of adding copies:
together with the stream's checkpoint this gives exactly-once results.

A row whose ``present`` flag is false removes its key from the current table.

Every :data:`SNAPSHOT_EVERY` batches, all that came before is folded into a snapshot beside the
table. Readers start from the newest finished snapshot, so what they read grows with the number of
keys, not with the length of the history. Old batches stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

BATCH = "batch_id"
PRESENT = "present"
SNAPSHOT_EVERY = 50


class ChangeLog:
    """An upsert table at ``path`` keyed by ``keys`` with value columns of ``schema``."""

    def __init__(self, path: str, keys: list[str], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def _stored_schema(self) -> StructType:
        fields = list(self.schema.fields)
        if PRESENT not in self.schema.fieldNames():
            fields.append(StructField(PRESENT, BooleanType()))
        return StructType([*fields, StructField(BATCH, LongType())])

    def write_batch(self, rows: DataFrame, batch_id: int, present: F.Column | None = None) -> None:
        """Store the changed rows of one micro-batch, replacing an earlier attempt."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            self._write_snapshot(rows.sparkSession, batch_id)
        flag = F.lit(True) if present is None else present
        (
            rows.select(*self.schema.fieldNames(), flag.alias(PRESENT))
            .write.mode("overwrite")
            .parquet(f"{self.path}/{BATCH}={batch_id}")
        )

    def _write_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the batches before ``batch_id``, unless an earlier attempt has done so."""
        if self._newest_snapshot(spark, batch_id) < batch_id:
            rows = self.current(spark, before_batch=batch_id)
            marked = rows.select("*", F.lit(True).alias(PRESENT), F.lit(batch_id - 1).cast("long").alias(BATCH))
            marked.write.mode("overwrite").parquet(self._snapshot_path(batch_id))

    def _snapshot_path(self, batch_id: int | str) -> str:
        return f"{self.path}-snapshots/before-{batch_id}"

    def _newest_snapshot(self, spark: SparkSession, before_batch: int | None) -> int:
        """The batch that the newest finished snapshot ends before; 0 if there is none."""
        context = spark.sparkContext
        marker = context._jvm.org.apache.hadoop.fs.Path(f"{self._snapshot_path('*')}/_SUCCESS")
        found = marker.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marker)
        ends = [int(s.getPath().getParent().getName().rpartition("-")[2]) for s in found or ()]
        return max((n for n in ends if before_batch is None or n <= before_batch), default=0)

    def history(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The newest snapshot and all rows stored since, optionally only up to ``before_batch``."""
        schema = self._stored_schema()
        rows = spark.read.schema(schema).parquet(self.path)
        if before_batch is not None:
            rows = rows.where(F.col(BATCH) < before_batch)
        start = self._newest_snapshot(spark, before_batch)
        if start:
            snapshot = spark.read.schema(schema).parquet(self._snapshot_path(start))
            rows = rows.where(F.col(BATCH) >= start).unionByName(snapshot)
        return rows

    def latest(self, history: DataFrame) -> DataFrame:
        """Latest row per key of ``history``, absent keys removed."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(*values, PRESENT), BATCH).alias("_row")
        return (
            history.groupBy(*self.keys)
            .agg(newest)
            .where(F.col("_row." + PRESENT))
            .select(*self.keys, *[F.col("_row." + c).alias(c) for c in values])
        )

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The table as of the last stored batch (or as of just before ``before_batch``)."""
        return self.latest(self.history(spark, before_batch))


class TotalsLog(ChangeLog):
    """A table whose batches hold what is to be added to the last column of ``schema``."""

    def latest(self, history: DataFrame) -> DataFrame:
        """The total per key; keys whose total is zero are left out."""
        value = self.schema.fieldNames()[-1]
        totals = history.groupBy(*self.keys).agg(F.sum(value).cast("long").alias(value))
        return totals.where(F.col(value) != 0)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create an empty table folder, so readers work before the first batch lands."""
    spark.range(0).write.mode("append").parquet(f"{path.rstrip('/')}/_empty")
