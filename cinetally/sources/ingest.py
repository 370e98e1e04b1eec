"""Ingest jobs: turn lines of the export and hand-off formats into typed rows.

Each function takes a DataFrame of lines (at least ``line``; ``line_no`` where a header
rule applies) and returns one row per input line with a ``status`` and the typed fields,
keeping every other input column (``file_name``, ``line_no``, ...) so that rejects can be
traced back. Downstream jobs read the ``ok`` rows; quarantine and counter jobs read the
rest. All parsing is narrow (no shuffle) and runs in native Spark expressions.

Statuses:

* ratings (lenient): ``header``, ``short``, ``bad_rating``, ``ok``
* ratings (strict): no status; short lines are dropped and a bad rating fails the job
* movies: ``header``, ``short``, ``ok``
* favourites: ``short``, ``ok``
* named favourites: ``short``, ``long``, ``ok``
* like counts: ``short``, ``long``, ``bad_count``, ``ok``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import (
    field,
    is_rating_literal,
    java_split,
    java_trim,
    parse_int32,
)
from cinetally.sources.lines import read_lines

OK = "ok"
HEADER = "header"
SHORT = "short"
LONG = "long"
BAD_RATING = "bad_rating"
BAD_COUNT = "bad_count"

RATING_HEADER_TOKEN = "userid"
MOVIE_HEADER_TOKEN = "movieid"


def _first_line(lines: DataFrame) -> Column:
    if "is_first_line" in lines.columns:
        return F.col("is_first_line")
    return F.col("line_no") == 0


def _carry(lines: DataFrame, *produced: str) -> list[str]:
    """Input columns to keep, minus the ones this job produces."""
    return [c for c in lines.columns if c not in produced]


def _status(*branches: tuple[Column, str], default: str) -> Column:
    expr = None
    for condition, value in branches:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return expr.otherwise(default)


def _parse_once(lines: DataFrame, prepared: dict[str, Column], parsed: dict[str, Column]) -> DataFrame:
    """Compute ``prepared`` and then ``parsed`` columns exactly once per line.

    ``parsed`` is evaluated inside a one-row generator. Catalyst pushes a later filter
    (such as ``status = 'ok'``) below plain projections by copying their expressions
    into the filter, which would split and pattern-match every line several times; it
    does not push a filter on generated columns below the generator that makes them.
    """
    staged = lines.withColumns(prepared)
    packed = F.struct(*[value.alias(name) for name, value in parsed.items()])
    return staged.select(*lines.columns, F.inline(F.array(packed)))


def ingest_ratings_lenient(lines: DataFrame, min_fields: int = 4) -> DataFrame:
    """Classify rating export lines, skipping and reporting bad ones instead of failing.

    The line is trimmed; line 0 is a header when its lower-cased text contains
    ``userid``. Other lines are split at commas (trailing empty fields dropped) and need
    ``min_fields``; field 3, trimmed, must be a rating literal. ``user_id``, ``movie_id``
    and ``rating`` are filled on ``ok`` rows only.
    """
    text, fields = F.col("_text"), F.col("_fields")
    rating_text = java_trim(field(fields, 3))
    status = _status(
        (_first_line(lines) & F.lower(text).contains(RATING_HEADER_TOKEN), HEADER),
        (F.size(fields) < min_fields, SHORT),
        (~is_rating_literal(rating_text), BAD_RATING),
        default=OK,
    )
    parsed = _parse_once(
        lines,
        {"_text": java_trim(F.col("line")), "_fields": java_split(java_trim(F.col("line")), ",")},
        {
            "status": status,
            "_user": java_trim(field(fields, 1)),
            "_movie": java_trim(field(fields, 2)),
            "_rating": rating_text,
        },
    )
    produced = ("status", "user_id", "movie_id", "rating")
    is_ok = F.col("status") == OK
    return parsed.select(
        *_carry(lines, *produced),
        "status",
        F.when(is_ok, F.col("_user")).alias("user_id"),
        F.when(is_ok, F.col("_movie")).alias("movie_id"),
        F.when(is_ok, F.col("_rating").try_cast("double")).alias("rating"),
    )


def strict_rating_fields(lines: DataFrame) -> DataFrame:
    """Fields of the strict rules, without failing: the line is split untrimmed.

    Returns the input columns plus ``keep`` (not line 0 and at least three fields),
    ``rating_text`` (field 3 trimmed) and ``rating_ok`` (it is a rating literal).
    """
    fields = F.col("_fields")
    rating_text = java_trim(field(fields, 3))
    return _parse_once(
        lines,
        {"_fields": java_split(F.col("line"), ",")},
        {
            "keep": ~_first_line(lines) & (F.size(fields) >= 3),
            "user_id": java_trim(field(fields, 1)),
            "movie_id": java_trim(field(fields, 2)),
            "rating_text": rating_text,
            "rating_ok": is_rating_literal(rating_text),
        },
    )


def ingest_ratings_strict(lines: DataFrame) -> DataFrame:
    """Parse legacy rating lines; any unparsable rating fails the job that reads them.

    Line 0 of every file is dropped whatever it holds, lines with under three fields
    are dropped silently, and the rest must carry a rating literal in field 3. The
    failure is part of the ``rating`` column itself, so it fires whenever a kept row is
    produced, also under ``count()``, and never on a dropped line.
    """
    parsed = strict_rating_fields(lines)
    rating = (
        F.when(
            F.col("keep") & ~F.col("rating_ok"),
            F.raise_error(
                F.concat(
                    F.lit("unparsable rating in strict ingest: "),
                    F.coalesce(F.col("rating_text"), F.lit("")),
                )
            ),
        )
        .when(F.col("keep"), F.col("rating_text").try_cast("double"))
        .cast("double")
    )
    produced = ("user_id", "movie_id", "rating")
    drop = ("keep", "rating_text", "rating_ok")
    return (
        parsed.withColumn("rating", rating)
        .where(F.col("rating").isNotNull())
        .select(*_carry(lines, *produced, *drop), *produced)
    )


def ingest_movies(lines: DataFrame) -> DataFrame:
    """Classify catalogue lines as header, short or ok, splitting at the first comma.

    The line is trimmed; line 0 is a header when it contains ``movieid`` (any case).
    The name is everything after the first comma, trimmed: it keeps quotes, later
    commas, genres and tabs, and may be empty.
    """
    text, parts = F.col("_text"), F.col("_parts")
    status = _status(
        (_first_line(lines) & F.lower(text).contains(MOVIE_HEADER_TOKEN), HEADER),
        (F.size(parts) < 2, SHORT),
        default=OK,
    )
    parsed = _parse_once(
        lines,
        {"_text": java_trim(F.col("line")), "_parts": F.split(java_trim(F.col("line")), ",", 2)},
        {"status": status, "_id": field(parts, 1), "_name": field(parts, 2)},
    )
    produced = ("status", "movie_id", "movie_name")
    is_ok = F.col("status") == OK
    return parsed.select(
        *_carry(lines, *produced),
        "status",
        F.when(is_ok, java_trim(F.col("_id"))).alias("movie_id"),
        F.when(is_ok, java_trim(F.col("_name"))).alias("movie_name"),
    )


def ingest_favourites(lines: DataFrame) -> DataFrame:
    """Classify favourite hand-off lines (``user<TAB>movie``) as short or ok.

    The line is split untrimmed at tabs with trailing empty fields dropped; two fields
    are needed and extra ones are ignored. Both ids are trimmed.
    """
    fields = F.col("_fields")
    parsed = _parse_once(
        lines,
        {"_fields": java_split(F.col("line"), "\t")},
        {
            "status": _status((F.size(fields) < 2, SHORT), default=OK),
            "_user": field(fields, 1),
            "_movie": field(fields, 2),
        },
    )
    produced = ("status", "user_id", "movie_id")
    is_ok = F.col("status") == OK
    return parsed.select(
        *_carry(lines, *produced),
        "status",
        F.when(is_ok, java_trim(F.col("_user"))).alias("user_id"),
        F.when(is_ok, java_trim(F.col("_movie"))).alias("movie_id"),
    )


def _two_tab_fields(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Trimmed line split at tabs: ``status`` short, long or ok, fields 1 and 2 trimmed."""
    fields = F.col("_fields")
    return _parse_once(
        lines,
        {"_fields": java_split(java_trim(F.col("line")), "\t")},
        {
            "_shape": _status((F.size(fields) < 2, SHORT), (F.size(fields) > 2, LONG), default=OK),
            "_first": java_trim(field(fields, 1)),
            "_second": java_trim(field(fields, 2)),
            **(extra or {}),
        },
    )


def ingest_named_favourites(lines: DataFrame) -> DataFrame:
    """Classify named favourite lines (``user<TAB>name``) as short, long or ok.

    The line is trimmed first, so ``<TAB>name`` is a single field (short) and a trailing
    CR is not a field. Exactly two tab-separated fields are needed.
    """
    parsed = _two_tab_fields(lines)
    produced = ("status", "user_id", "movie_name")
    is_ok = F.col("_shape") == OK
    return parsed.select(
        *_carry(lines, *produced),
        F.col("_shape").alias("status"),
        F.when(is_ok, F.col("_first")).alias("user_id"),
        F.when(is_ok, F.col("_second")).alias("movie_name"),
    )


def ingest_like_counts(lines: DataFrame) -> DataFrame:
    """Classify like-count hand-off lines (``title<TAB>count``).

    As named favourites, and the count must be a signed 32-bit decimal integer (any
    script's digits, leading zeros and a sign allowed); otherwise ``bad_count``.
    """
    parsed = _two_tab_fields(lines, {"_count": parse_int32(java_trim(field(F.col("_fields"), 2)))})
    status = F.when((F.col("_shape") == OK) & F.col("_count").isNull(), BAD_COUNT).otherwise(
        F.col("_shape")
    )
    produced = ("status", "title", "like_count")
    is_ok = (F.col("_shape") == OK) & F.col("_count").isNotNull()
    return parsed.select(
        *_carry(lines, *produced),
        status.alias("status"),
        F.when(is_ok, F.col("_first")).alias("title"),
        F.when(is_ok, F.col("_count").cast("bigint")).alias("like_count"),
    )


def accepted(ingested: DataFrame) -> DataFrame:
    """The ``ok`` rows of an ingest job."""
    return ingested.where(F.col("status") == OK)


def rejected(ingested: DataFrame, *statuses: str) -> DataFrame:
    """Rows of an ingest job with one of the given statuses."""
    return ingested.where(F.col("status").isin(*statuses))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The movies in the catalogue files under ``folder``: ``file_name, movie_id, movie_name, damaged``.

    Files are read as UTF-8. Old exports in another encoding load all the same: each invalid byte
    sequence becomes U+FFFD and its line is marked as damaged, never dropped.
    """
    movies = ingest_movies(read_lines(spark, folder, damaged="damaged"))
    return accepted(movies).select("file_name", "movie_id", "movie_name", "damaged")
