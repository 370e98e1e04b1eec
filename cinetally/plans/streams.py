"""Table-driven runs of the streaming jobs.

Each function streams one table of the data folder (its Parquet files are picked up by the
file source like any files landing in a watched folder), runs the stream until all
available input is processed, and returns the kept-current output table. Outputs and
checkpoints go to fresh folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.plans.tables import catalogue_rows
from cinetally.session import scratch_path
from cinetally.sources.lines import LINE_COLUMNS
from cinetally.streaming import daily, line_stream, log_stream


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return log_stream.read_table_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def streaming_favourite_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourites kept current by a stream over the rating log."""
    query, table = log_stream.run_favourites(
        _stream_table(spark, data_dir, "rating_log"),
        scratch_path(spark, "stream-favourites"),
        scratch_path(spark, "stream-favourites-checkpoint"),
    )
    query.awaitTermination()
    return table.current(spark)


def streaming_named_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named favourites kept current by a stream over the rating log."""
    query, table = log_stream.run_named_favourites(
        _stream_table(spark, data_dir, "rating_log"),
        catalogue_rows(spark, data_dir),
        scratch_path(spark, "stream-named"),
        scratch_path(spark, "stream-named-checkpoint"),
    )
    query.awaitTermination()
    return table.current(spark)


def streaming_like_groups_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like groups kept current by a stream over the rating log."""
    query, tables = log_stream.run_like_groups(
        _stream_table(spark, data_dir, "rating_log"),
        catalogue_rows(spark, data_dir),
        scratch_path(spark, "stream-like-groups"),
        scratch_path(spark, "stream-like-groups-checkpoint"),
    )
    query.awaitTermination()
    return tables.like_groups(spark)


def streaming_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like counts kept current by a stream over named favourite lines."""
    lines = _stream_table(spark, data_dir, "named_favourite_lines").select(*LINE_COLUMNS)
    query, table = line_stream.run_like_counts(
        lines,
        scratch_path(spark, "stream-like-counts"),
        scratch_path(spark, "stream-like-counts-checkpoint"),
    )
    query.awaitTermination()
    return table.current(spark)


def daily_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per day, in time and late, kept current by a stream over the rating log."""
    query, tables = daily.run_daily_counts(
        _stream_table(spark, data_dir, "rating_log"),
        scratch_path(spark, "stream-daily"),
        scratch_path(spark, "stream-daily-checkpoint"),
    )
    query.awaitTermination()
    return tables.daily(spark)


DAILY_RATINGS_SQL = """
WITH events AS (
  SELECT DISTINCT event_id, CAST(coalesce(rated_at, arrived_at) AT TIME ZONE 'UTC' AS DATE) AS day,
    CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrived_on
  FROM rating_log)
SELECT day, count(*) FILTER (arrived_on < day + 8) AS ratings, count(*) FILTER (arrived_on >= day + 8) AS late_ratings
FROM events GROUP BY day
"""
