"""Ratings per day while the log streams in.

A day stays open for a week after it ends. Ratings that arrive later are counted apart and kept in a
table of their own, so none is lost. Whether a rating is late depends on its own two times alone, not on the
batch it comes in.

Resent events are dropped by their id. The ids of earlier batches are in a table, of which a batch reads those
that arrived up to ``RESENT_DAYS`` before its own events. They are never held in memory, so a long log can also be
read at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from cinetally.operators.reports import utc_day
from cinetally.session import materialize
from cinetally.streaming.changelog import BATCH, TotalsLog, ensure_folder

OPEN_DAYS = 7
RESENT_DAYS = 30
DAILY_SCHEMA = StructType([StructField("day", DateType()), StructField("late", LongType()), StructField("ratings", LongType())])


def with_day(log: DataFrame) -> DataFrame:
    """Add ``day``, the rating's day in UTC, and ``late``: 1 if it arrived after the day had closed."""
    day = utc_day(F.coalesce("rated_at", "arrived_at"))
    closed = F.datediff(utc_day(F.col("arrived_at")), day) > OPEN_DAYS
    return log.withColumn("day", day).withColumn("late", closed.cast("long"))


class DailyTables:
    """The tables behind the daily counts."""

    def __init__(self, root: str):
        self.counts = TotalsLog(f"{root}/counts", ["day", "late"], DAILY_SCHEMA)
        self.late_path = f"{root}/late"
        self.ids_path = f"{root}/ids"

    def daily(self, spark: SparkSession) -> DataFrame:
        """``day, ratings, late_ratings`` of every day with an event."""
        n = F.col("ratings")
        return self.counts.current(spark).groupBy("day").agg(
            F.coalesce(F.sum(F.when(F.col("late") == 0, n)), F.lit(0)).alias("ratings"),
            F.coalesce(F.sum(F.when(F.col("late") == 1, n)), F.lit(0)).alias("late_ratings"),
        )

    def late_ratings(self, spark: SparkSession) -> DataFrame:
        """Every late event in full, each once."""
        return spark.read.parquet(self.late_path).drop(BATCH)

    def new_events(self, sent: DataFrame, batch_id: int) -> DataFrame:
        """The events of one batch that no batch before it had."""
        first = sent.agg(F.min(F.unix_micros("arrived_at"))).first()[0] or 0
        since = F.timestamp_micros(F.lit(first)) - F.expr(f"INTERVAL {RESENT_DAYS} DAYS")
        ids = sent.sparkSession.read.schema(f"event_id bigint, arrived_at timestamp, {BATCH} bigint").parquet(self.ids_path)
        earlier = ids.where((F.col(BATCH) < batch_id) & (F.col("arrived_at") >= since))
        return sent.join(earlier.select("event_id"), "event_id", "left_anti").select(sent.columns)


def run_daily_counts(
    log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, DailyTables]:
    """Keep the daily counts and the late ratings current in tables under ``root``.

    Each batch replaces its own folders, so a batch that is repeated after a failure adds nothing twice.
    """
    tables = DailyTables(root)
    ensure_folder(log.sparkSession, tables.counts.path)
    ensure_folder(log.sparkSession, tables.ids_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        sent = materialize(batch.dropDuplicates(["event_id"]))
        rows = tables.new_events(sent, batch_id)
        counted = rows.groupBy("day", "late").agg(F.count("*").alias("ratings"))
        late = rows.where("late = 1").drop("day", "late")
        late.write.mode("overwrite").parquet(f"{tables.late_path}/{BATCH}={batch_id}")
        tables.counts.write_batch(counted, batch_id)
        sent.select("event_id", "arrived_at").write.mode("overwrite").parquet(f"{tables.ids_path}/{BATCH}={batch_id}")

    writer = with_day(log).writeStream.foreachBatch(apply_batch)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.start(), tables
