"""Quarantine tables: lines the readers reject, kept with the reason so they can be fixed.

Accepted and rejected rows of one ingest pass are written together in a single job,
partitioned by ``outcome``, so the input is read and parsed once for both tables.
Rejected rows keep the line exactly as stored; accepted rows keep only typed fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.sources import ingest

ACCEPTED = "accepted"
REJECTED = "rejected"


@dataclass
class QuarantineTables:
    accepted: DataFrame
    rejected: DataFrame
    path: str


def rejected_lines(ingested: DataFrame) -> DataFrame:
    """``file_name, line_no, line, reason`` of every line that is neither ok nor a header."""
    return ingested.where(~F.col("status").isin(ingest.OK, ingest.HEADER)).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def uncounted_named_lines(named_ingested: DataFrame) -> DataFrame:
    """Named favourite lines the like count skips: short, long, or a name without ')'."""
    reason = F.when(F.col("status") != ingest.OK, F.col("status")).when(
        ~F.col("movie_name").contains(")"), F.lit("no_paren")
    )
    return (
        named_ingested.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_accepted_and_rejected(
    ingested: DataFrame, path: str, typed_columns: list[str]
) -> QuarantineTables:
    """Write the ok rows and the rejected rows of one ingest pass as two tables.

    Header lines belong to neither table. Both tables live under ``path``, split by the
    ``outcome`` partition column, and are returned read back from storage.
    """
    is_ok = F.col("status") == ingest.OK
    tagged = ingested.where(F.col("status") != ingest.HEADER).select(
        "file_name",
        "line_no",
        F.when(~is_ok, F.col("line")).alias("line"),
        F.when(~is_ok, F.col("status")).alias("reason"),
        *typed_columns,
        F.when(is_ok, ACCEPTED).otherwise(REJECTED).alias("outcome"),
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = ingested.sparkSession.read.schema(tagged.schema).parquet(path)
    accepted = stored.where(F.col("outcome") == ACCEPTED).select(
        "file_name", "line_no", *typed_columns
    )
    rejected = stored.where(F.col("outcome") == REJECTED).select(
        "file_name", "line_no", "line", "reason"
    )
    return QuarantineTables(accepted, rejected, path)
