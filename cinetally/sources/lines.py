"""Reading text files as numbered lines.

Every job in this library starts from lines of text with their position in the file:
``file_name`` (path relative to the folder that was read), ``line_no`` (0-based) and
``line``. Header rules look at line 0, and quarantine tables point back at a file and
line. Tables that already hold lines in that shape (for example Parquet copies of
exports) can be passed to the ingest jobs directly; :func:`scan_lines` produces the same
shape from a folder of text files.

Spark's text source does not report line positions. A file larger than a split is read
by several tasks, so positions are recovered per *chunk* (one file's share of one input
split): each row gets ``monotonically_increasing_id()`` on the scan, chunks are counted
and ordered by their byte offset inside the file, and each line's position is its
chunk's running offset plus its rank inside the chunk. Only the per-chunk summary moves
between tasks; the lines themselves are never shuffled for numbering. The summary has a file name and a
few numbers for each input split, no more than the driver's own list of files and splits, so
it is always broadcast.

Counting takes a pass over all lines of its own. Most jobs only need to know which lines come first in
their files; :func:`read_lines` tells them in a single pass.
"""

from __future__ import annotations

import os
from functools import lru_cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "line")


def _folder_path(folder: str) -> str:
    """Absolute path component of a folder, as it appears inside Spark's file URIs."""
    parsed = urlparse(folder)
    if parsed.scheme and len(parsed.scheme) > 1:
        path = parsed.path
    else:
        path = os.path.abspath(folder)
    return path.rstrip("/") + "/"


def _decoded_path(uri: F.Column) -> F.Column:
    """Percent-decode a file URI; '+' is a literal plus inside URI paths."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def tag_files(scanned: DataFrame, damaged: str | None = None) -> DataFrame:
    """Tag the rows of a text scan with their file and the split offset they were read at.

    Bytes that are not valid UTF-8 become U+FFFD, so whatever is written from the lines is text.
    The column ``damaged``, if named, tells for which lines that was needed.
    """
    return scanned.select(
        F.make_valid_utf8("value").alias("line"),
        *([(~F.is_valid_utf8("value")).alias(damaged)] if damaged else []),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def tag_order(tagged_files: DataFrame) -> DataFrame:
    """Add ``_row``, increasing in scan order inside each task.

    Must be applied directly on the scan, so the ids follow the order lines were read.
    """
    return tagged_files.withColumn("_row", F.monotonically_increasing_id())


def tag_scan(scanned: DataFrame, damaged: str | None = None) -> DataFrame:
    """File, split offset and scan order of every row of a text scan."""
    return tag_order(tag_files(scanned, damaged))


def number_lines(tagged: DataFrame, folder: str) -> DataFrame:
    """Turn a tagged scan into ``file_name, line_no, line, is_first_line``."""
    content = [c for c in tagged.columns if not c.startswith("_")]
    tagged = tagged.withColumn("_file", F.xxhash64("_path"))
    chunks = tagged.groupBy("_file", "_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first_row")
    )
    by_offset = Window.partitionBy("_file").orderBy("_block")
    chunks = chunks.withColumn("_offset", F.sum("_rows").over(by_offset) - F.col("_rows"))
    chunks = chunks.select("_file", "_block", "_first_row", "_offset", _relative(F.col("_path"), folder).alias("_name"))
    return (
        tagged.join(F.broadcast(chunks), ["_file", "_block"])
        .select(
            F.col("_name").alias("file_name"),
            (F.col("_offset") + F.col("_row") - F.col("_first_row")).alias("line_no"),
            *content,
        )
        .withColumn("is_first_line", F.col("line_no") == 0)
    )


def _relative(path: F.Column, folder: str) -> F.Column:
    """A file's path below ``folder``."""
    prefix = _folder_path(folder)
    decoded = _decoded_path(path)
    start = F.locate(prefix, decoded)
    return F.when(start > 0, F.substring(decoded, start + F.lit(len(prefix)), F.lit(1 << 30))).otherwise(decoded)


def _text_files(spark: SparkSession, folder: str, recursive: bool, line_end: str | None) -> DataFrame:
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if line_end:
        reader = reader.option("lineSep", line_end)
    return reader.text(folder)


@lru_cache(maxsize=1)
def _second_session(spark: SparkSession) -> SparkSession:
    return spark.newSession()


def _split_per_task(spark: SparkSession) -> SparkSession:
    """A session set up as ``spark`` is, but that never puts several splits of files into one task.

    Spark fills a task with files until their sizes, and a fixed cost for each, reach a limit. With a cost
    as high as the limit, one file fills it.
    """
    own = _second_session(spark)
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.files.openCostInBytes", own.conf.get("spark.sql.files.maxPartitionBytes"))
    own.conf.unset("spark.sql.files.maxPartitionNum")
    return own


def read_lines(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    line_end: str | None = None,
    damaged: str | None = None,
) -> DataFrame:
    """Read every text file under ``folder`` once, as ``file_name, line, is_first_line``.

    Lines and files are taken as in :func:`scan_lines`. Every task reads one split, so its first row is a
    file's first line just when the split begins at offset 0.
    """
    tagged = tag_scan(_text_files(_split_per_task(spark), folder, recursive, line_end), damaged)
    first_of_task = F.col("_row").bitwiseAND((1 << 33) - 1) == 0
    return tagged.select(
        _relative(F.col("_path"), folder).alias("file_name"),
        *[c for c in tagged.columns if not c.startswith("_")],
        ((F.col("_block") == 0) & first_of_task).alias("is_first_line"),
    )


def scan_lines(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    line_end: str | None = None,
    damaged: str | None = None,
) -> DataFrame:
    """Read every text file under ``folder`` as numbered lines.

    Returns ``file_name, line_no, line, is_first_line``. Lines end at LF, CRLF or a lone
    CR, or only at ``line_end`` if it is given, and the terminator is not part of the line. Files and
    folders whose names start with ``_`` or ``.`` are skipped, as Spark's file listing does for all
    sources. The column ``damaged``, if named, marks lines that held invalid UTF-8.
    """
    return number_lines(tag_scan(_text_files(spark, folder, recursive, line_end), damaged), folder)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a table of lines already stored as ``file_name, line_no, line`` (e.g. Parquet)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def under_folder(lines: DataFrame, folder: str) -> DataFrame:
    """The lines of files inside one sub-folder, as if that folder had been read alone."""
    prefix = folder.rstrip("/") + "/"
    return lines.where(F.col("file_name").startswith(prefix))


def numbered_output(lines: DataFrame) -> DataFrame:
    """Number the lines of a written output folder 1.. in file-name order, then line order.

    ``seq`` is the position a reader sees when concatenating the part files by name.
    Only one row per file is ranked globally, and the file count is bounded by the
    number of tasks that wrote the folder.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    in_order = Window.orderBy("file_name")
    per_file = per_file.withColumn(
        "_offset", F.sum("_rows").over(in_order) - F.col("_rows")
    ).drop("_rows")
    return lines.join(F.broadcast(per_file), "file_name").select(
        (F.col("_offset") + F.col("line_no") + 1).alias("seq"), "line"
    )
