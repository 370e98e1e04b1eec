"""Favourites kept current while the app rating log streams in.

The per-user favourite is a streaming aggregation, ``min(struct(-rating, movie_id))``
over eligible rows, whose state lives in the query's checkpoint. In update mode every
micro-batch emits only the users whose favourite may have changed, and a
``foreachBatch`` sink applies them to keyed tables (:class:`ChangeLog`). Lateness does
not matter: there is no watermark and no row is dropped, because the aggregate is exact
over all rows ever seen, whatever their timestamps.

* :func:`run_favourites` keeps ``user_id -> movie_id``.
* :func:`run_named_favourites` also joins the static catalogue inside each batch; a user
  whose new favourite is not catalogued leaves the named table.
* :func:`run_like_groups` turns favourite changes into like deltas per title (the old
  title loses one, the new title gains one) and stores them per batch; the report sums
  the deltas, so counts fall as well as rise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinetally.functions.text import title_of
from cinetally.operators import favourites, popularity
from cinetally.session import materialize
from cinetally.streaming.changelog import ChangeLog, TotalsLog, ensure_folder

FAVOURITES_SCHEMA = StructType(
    [StructField("user_id", StringType()), StructField("movie_id", StringType())]
)
NAMED_SCHEMA = StructType([*FAVOURITES_SCHEMA.fields, StructField("movie_name", StringType())])
TITLED_SCHEMA = StructType([*FAVOURITES_SCHEMA.fields, StructField("title", StringType())])
DELTA_SCHEMA = StructType([StructField("title", StringType()), StructField("delta", LongType())])


def read_parquet_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder`` whose names match ``file_glob``."""
    schema_source = spark.read.option("pathGlobFilter", file_glob).parquet(folder)
    reader = spark.readStream.schema(schema_source.schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream one Parquet table, stored as a single file or as a folder of files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    # The file source takes a plain path for a folder, but lists files and folders alike for a pattern.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{folder}/{{{name}}}")


def favourite_updates(log: DataFrame) -> DataFrame:
    """Streaming ``user_id, movie_id`` favourites; in update mode only changed users."""
    key = F.struct((-F.col("rating")).alias("neg_score"), F.col("movie_id").alias("item"))
    return (
        log.where(favourites.is_eligible("rating", "movie_id"))
        .groupBy("user_id")
        .agg(F.min(key).alias("_best"))
        .select("user_id", F.col("_best.item").alias("movie_id"))
    )


def _start(
    updates: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_favourites(
    log: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, ChangeLog]:
    """Keep ``user_id -> movie_id`` current in the table at ``table_path``."""
    table = ChangeLog(table_path, ["user_id"], FAVOURITES_SCHEMA)
    ensure_folder(log.sparkSession, table_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    return _start(favourite_updates(log), apply_batch, checkpoint, trigger), table


def run_named_favourites(
    log: DataFrame,
    movies: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, ChangeLog]:
    """Keep ``user_id -> movie_id, movie_name`` current; ``movies`` is the static catalogue.

    The catalogue is read once, when the stream starts.
    """
    names = materialize(movies.groupBy("movie_id").agg(F.max("movie_name").alias("movie_name")))
    table = ChangeLog(table_path, ["user_id"], NAMED_SCHEMA)
    ensure_folder(log.sparkSession, table_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(names, "movie_id", "left")
        table.write_batch(named, batch_id, present=F.col("movie_name").isNotNull())

    return _start(favourite_updates(log), apply_batch, checkpoint, trigger), table


class LikeGroupTables:
    """The tables behind the streaming like-group report."""

    def __init__(self, root: str):
        self.favourites = ChangeLog(f"{root}/favourites", ["user_id"], TITLED_SCHEMA)
        self.deltas = TotalsLog(f"{root}/deltas", ["title"], DELTA_SCHEMA)

    def like_counts(self, spark: SparkSession) -> DataFrame:
        """Current likes per title: the sum of all stored deltas, titles with none left out."""
        return self.deltas.current(spark).withColumnRenamed("delta", "like_count")

    def like_groups(self, spark: SparkSession) -> DataFrame:
        return popularity.titles_by_like_count(self.like_counts(spark), with_size=True)


def run_like_groups(
    log: DataFrame,
    movies: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, LikeGroupTables]:
    """Keep titles-by-like-count current from the log stream and a static catalogue.

    Each batch looks up the changed users' previous titles in the favourites table as of
    the batch before, so a replayed batch computes the same deltas again. The catalogue is read
    once, when the stream starts.
    """
    titles = materialize(
        movies.groupBy("movie_id")
        .agg(F.max("movie_name").alias("movie_name"))
        .select("movie_id", title_of("movie_name").alias("title"))
    )
    tables = LikeGroupTables(root)
    spark = log.sparkSession
    ensure_folder(spark, tables.favourites.path)
    ensure_folder(spark, tables.deltas.path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changed = (
            batch.join(titles, "movie_id", "left").select("user_id", "movie_id", "title").persist()
        )
        history = tables.favourites.history(spark, before_batch=batch_id).join(
            changed.select("user_id"), "user_id", "left_semi"
        )
        previous = tables.favourites.latest(history)
        gained = changed.select("title", F.lit(1).alias("delta"))
        lost = previous.select("title", F.lit(-1).alias("delta"))
        deltas = (
            gained.unionByName(lost)
            .where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.sum("delta").cast("bigint").alias("delta"))
            .where(F.col("delta") != 0)
        )
        tables.deltas.write_batch(deltas, batch_id)
        tables.favourites.write_batch(changed, batch_id)
        changed.unpersist()

    return _start(favourite_updates(log), apply_batch, checkpoint, trigger), tables
