"""Text sinks for the hand-off formats.

Hand-off files are ``key<TAB>value`` lines with no header, quoting or escaping, written
in key order so that reading the part files by name gives sorted output. Spark's CSV
writer is not used: it would quote names and turn empty strings into ``""``.

Sorting happens only here, at the sink, through a range-partitioned ``orderBy``: every
task writes one sorted, disjoint key range, so part-file names carry the global order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CREATE = "errorifexists"
REPLACE = "overwrite"
CATALOGUE_HEADER = "movieId,title,genres"


def tsv_line(*values: Column | str) -> Column:
    """Tab-joined text of the values; a null is written as nothing."""
    parts = []
    for i, value in enumerate(values):
        col = F.col(value) if isinstance(value, str) else value
        if i:
            parts.append(F.lit("\t"))
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat(*parts)


def render_tsv(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """One ``line`` per row, ``key<TAB>value``, keeping the other columns for ordering."""
    return df.withColumn("line", tsv_line(key, value))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists, before any work is done for it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(context._jsc.hadoopConfiguration()).exists(place):
        raise AnalysisException(f"output {path!r} already exists")


def write_tsv(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    order_by: list[Column | str],
    mode: str = REPLACE,
) -> None:
    """Write ``key<TAB>value`` lines to ``path`` ascending by ``order_by``.

    ``mode`` is :data:`CREATE` (refuse an existing folder) or :data:`REPLACE` (delete it
    first). Spark's commit protocol makes the folder appear only on success; a rerun in
    replace mode leaves only the new complete output.
    """
    if mode not in (CREATE, REPLACE):
        raise ValueError(f"unknown sink mode {mode!r}")
    if not path:
        raise ValueError("an output path is required")
    (
        render_tsv(df, key, value)
        .orderBy(*order_by)
        .select("line")
        .write.mode(mode)
        .text(path)
    )


def write_catalogue(movies: DataFrame, path: str) -> None:
    """Write ``movie_id,movie_name`` lines under a header line, as the catalogue readers expect.

    Lines are in movie id order and every file starts with the header: it is put before the first
    row of each task, and a task writes a single file. A catalogue without movies has no lines.
    """
    first_of_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = F.concat("movie_id", F.lit(","), "movie_name")
    (
        movies.orderBy("movie_id")
        .select(F.when(first_of_task, F.concat(F.lit(f"{CATALOGUE_HEADER}\n"), line)).otherwise(line))
        .write.option("maxRecordsPerFile", 0)
        .text(path, lineSep="\n")
    )
