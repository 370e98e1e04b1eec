"""All rating exports as one typed table, so that later jobs need not parse text again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import field, java_split, java_trim
from cinetally.operators.reports import utc_month
from cinetally.plans.quarantine import rejected_lines
from cinetally.session import materialize
from cinetally.sources import ingest


def typed_ratings(ingested: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, copies`` of the accepted lines, each distinct rating once.

    ``rated_at`` comes from a fourth field of up to eleven digits, in seconds; older exports have none.
    """
    seconds = java_trim(field(java_split(java_trim(F.col("line")), ","), 4))
    rated_at = F.when(seconds.rlike("^[0-9]{1,11}$"), F.timestamp_seconds(seconds.try_cast("long")))
    return (
        ingested.where(F.col("status") == ingest.OK)
        .select("user_id", "movie_id", "rating", rated_at.alias("rated_at"))
        .groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.count("*").alias("copies"))
    )


def store_ratings(lines: DataFrame, path: str) -> DataFrame:
    """Write the ratings by month under ``path``, and the rejected lines beside them; return the ratings.

    Daily and legacy exports are read alike. Each run replaces both tables. Rows are dealt by month and
    user, so a month with most of the ratings is written by several tasks.
    """
    ingested = materialize(ingest.ingest_ratings_lenient(lines, min_fields=3))
    rejected_lines(ingested).withColumnRenamed("reason", "status").write.mode("overwrite").parquet(f"{path}/rejected")
    ratings = typed_ratings(ingested)
    monthly = ratings.withColumn("month", utc_month(F.col("rated_at"))).repartitionByRange("month", "user_id", "movie_id")
    monthly.write.mode("overwrite").partitionBy("month").parquet(f"{path}/ratings")
    return lines.sparkSession.read.schema(monthly.schema).parquet(f"{path}/ratings").select(ratings.columns)
