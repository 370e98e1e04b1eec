"""Streams of hand-off lines and of rating export files.

* :func:`run_like_counts` keeps likes per title current while named favourite lines
  stream in. Parsing is stateless; the count per title is a streaming aggregate whose
  state is in the checkpoint, so a restarted query neither loses nor recounts lines.
* :func:`run_rating_file_ingest` ingests rating export files as they land in a folder.
  A file source reads each new file whole in one micro-batch and records it in the
  checkpoint, so every file is processed once. Inside the batch the files' lines are
  numbered as in :func:`~cinetally.sources.lines.scan_lines`, which lets the header
  rule judge line 0 of each file, and the batch's ingested rows, rejects and counter
  increments are written under its batch id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinetally.operators import popularity, quality
from cinetally.sources import ingest
from cinetally.sources.lines import number_lines, tag_files, tag_order
from cinetally.streaming.changelog import ChangeLog, ensure_folder

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LIKE_COUNT_SCHEMA = StructType(
    [StructField("title", StringType()), StructField("like_count", LongType())]
)


def run_like_counts(
    named_lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, ChangeLog]:
    """Keep ``title -> like_count`` current from a stream of named favourite lines."""
    titled = popularity.extract_title(ingest.accepted(ingest.ingest_named_favourites(named_lines)))
    counts = titled.groupBy("title").agg(F.count(F.lit(1)).alias("like_count"))
    table = ChangeLog(table_path, ["title"], LIKE_COUNT_SCHEMA)
    ensure_folder(named_lines.sparkSession, table_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(), table


class RatingIngestTables:
    """Outputs of the streaming rating ingest, each written per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    @property
    def ingested(self) -> DataFrame:
        return self._read("ingested").drop("batch_id", "line")

    @property
    def quarantine(self) -> DataFrame:
        return self._read("quarantine").drop("batch_id")

    @property
    def counters(self) -> DataFrame:
        """Running RatingsMapper counters: the sum of every batch's increments."""
        return (
            self._read("counters")
            .groupBy("counter_name")
            .agg(F.sum("value").cast("bigint").alias("value"))
        )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, streams list the files of a batch in a few tasks for each core, not in one for each file.

    It is a setting of the whole session, and streams look it up at every batch.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def run_rating_file_ingest(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    max_bytes_per_trigger: int | None = None,
) -> tuple[StreamingQuery, RatingIngestTables]:
    """Classify the lines of rating export files arriving under ``folder``.

    A batch has a fixed cost, so many small files are best limited by their size in bytes, not by
    their number. Only one of the two limits can be set. Run such a stream inside :func:`few_listing_tasks`.
    """
    # Lines end at LF alone, so a rejected line keeps its CR in the quarantine.
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    tagged = tag_files(reader.text(folder))
    tables = RatingIngestTables(spark, root)
    # An empty batch -1 per table, so the tables can be read before any file arrives.
    for name, schema in {
        "ingested": "file_name string, line_no bigint, status string, user_id string, "
        "movie_id string, rating double, line string",
        "quarantine": "file_name string, line_no bigint, reason string, line string",
        "counters": "counter_name string, value bigint",
    }.items():
        empty = spark.createDataFrame([], schema)
        empty.write.mode("overwrite").parquet(f"{tables.root}/{name}/batch_id=-1")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        suffix = f"batch_id={batch_id}"
        rejected = F.col("status").isin(ingest.SHORT, ingest.BAD_RATING)
        # Lines are parsed once: the other two tables are made from the stored rows, which keep the text of rejects.
        ingested = ingest.ingest_ratings_lenient(number_lines(tag_order(batch), folder)).drop("is_first_line")
        ingested.withColumn("line", F.when(rejected, F.col("line"))).write.mode("overwrite").parquet(
            f"{tables.root}/ingested/{suffix}"
        )
        stored = batch.sparkSession.read.schema(ingested.schema).parquet(f"{tables.root}/ingested/{suffix}")
        stored.where(rejected).select(
            "file_name", "line_no", F.col("status").alias("reason"), "line"
        ).write.mode("overwrite").parquet(f"{tables.root}/quarantine/{suffix}")
        quality.ratings_mapper_counters(stored).select("counter_name", "value").write.mode(
            "overwrite"
        ).parquet(f"{tables.root}/counters/{suffix}")

    writer = (
        tagged.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(), tables
