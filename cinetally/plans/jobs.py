"""The rating jobs: favourites, favourite names, like counts and their chains.

Each job has two layers:

* a *stage* function over DataFrames of lines (``file_name, line_no, line``) that
  returns lazy DataFrames, usable alone or composed into a longer plan;
* a *job* function that reads folders of text, runs the stage, writes the text
  hand-off format, reports the data-quality counters and returns a :class:`JobResult`.

A job computes its main result once (:func:`~cinetally.session.materialize`) and then
writes, counts and returns from the stored rows, so a sink, the counters and the caller
never recompute the plan. The lenient favourite stage gets the favourites and the line
status counts from a single aggregate, so the rating lines are scanned and shuffled once.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import catalogue, favourites, popularity, quality
from cinetally.session import materialize
from cinetally.sources import ingest, sinks
from cinetally.sources.lines import read_lines

log = logging.getLogger("cinetally")


@dataclass
class JobResult:
    """What a job produced: its main table, its counters and the folders it wrote."""

    table: DataFrame
    counters: DataFrame | None = None
    outputs: dict[str, str] = field(default_factory=dict)
    counter_values: dict[tuple[str, str], int] = field(default_factory=dict)

    def report(self) -> dict[tuple[str, str], int]:
        """Compute the counters (a handful of rows) and log them."""
        if self.counters is not None and not self.counter_values:
            for row in self.counters.collect():
                self.counter_values[(row.counter_group, row.counter_name)] = row.value
            for (group, name), value in sorted(self.counter_values.items()):
                log.info("%s.%s=%d", group, name, value)
        return self.counter_values


# ---------------------------------------------------------------------------------------
# Path checks


def _normalized(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme and len(parsed.scheme) > 1:
        return f"{parsed.scheme}://{parsed.netloc}{os.path.normpath(parsed.path or '/')}"
    return os.path.abspath(path)


def require_paths(inputs: list[str | None], outputs: list[str | None]) -> None:
    """Refuse missing paths and an output that equals or contains an input."""
    for path in [*inputs, *outputs]:
        if not path:
            raise ValueError("every input and output path must be given")
    for out in outputs:
        out_path = _normalized(out).rstrip("/") + "/"
        for source in inputs:
            source_path = _normalized(source).rstrip("/") + "/"
            if source_path.startswith(out_path):
                raise ValueError(f"output {out!r} would overwrite input {source!r}")


# ---------------------------------------------------------------------------------------
# Stages over DataFrames of lines


def lenient_favourite_stage(rating_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Favourites of lenient ingest and the line status counts, from one aggregate.

    Returns ``(combined, ingested)``. Only ok lines have a user, so grouping by status and user
    gives a row for each user and one for each other status; split it with
    :func:`split_lenient_result` into ``per_user`` (``user_id, rows, top_score,
    best_item`` for every user with an ok line, ``best_item`` null when none can win)
    and ``per_status`` (``status, lines``). Materialize ``combined`` before using both.
    """
    ingested = ingest.ingest_ratings_lenient(rating_lines)
    best_key = F.struct(
        (-F.col("rating")).alias("neg_score"), F.col("movie_id").alias("item")
    )
    combined = (
        ingested.groupBy("status", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(favourites.is_eligible("rating", "movie_id"), best_key)).alias("_best"),
        )
        .select(
            "user_id",
            "status",
            "n",
            (-F.col("_best.neg_score")).alias("top_score"),
            F.col("_best.item").alias("best_item"),
        )
    )
    return combined, ingested


def split_lenient_result(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users and the line counts of :func:`lenient_favourite_stage`."""
    per_user = combined.where(F.col("status") == ingest.OK).select(
        "user_id", F.col("n").alias("rows"), "top_score", "best_item"
    )
    per_status = combined.groupBy("status").agg(F.sum("n").alias("lines"))
    return per_user, per_status


def favourites_of(per_user: DataFrame) -> DataFrame:
    """``user_id, movie_id`` of users that have a winning rating."""
    return per_user.where(F.col("best_item").isNotNull()).select(
        "user_id", F.col("best_item").alias("movie_id")
    )


def _status_counters(per_status: DataFrame) -> DataFrame:
    """RatingsMapper counters from per-status line counts."""

    def total(status: str):
        return F.sum(F.when(F.col("status") == status, F.col("lines")))

    return quality.counter_rows(
        quality.RATINGS_MAPPER,
        {
            "HeaderSkipped": total(ingest.HEADER),
            "InvalidLines": total(ingest.SHORT),
            "ValidLines": total(ingest.OK),
            "InvalidRatings": total(ingest.BAD_RATING),
        },
        per_status,
    )


def strict_favourite_stage(legacy_lines: DataFrame) -> DataFrame:
    """Favourites from strict ingest; evaluating the result fails on a bad rating."""
    return favourites.favourite_per_user(ingest.ingest_ratings_strict(legacy_lines))


def name_join_stage(favourite_rows: DataFrame, movie_lines: DataFrame) -> dict[str, DataFrame]:
    """Join ok favourite rows (``user_id, movie_id``) to the catalogue read from its lines."""
    movies_in = ingest.ingest_movies(movie_lines)
    movies = ingest.accepted(movies_in).select("movie_id", "movie_name")
    joined = catalogue.join_movie_names(favourite_rows.select("user_id", "movie_id"), movies)
    return {"movies_ingested": movies_in, "movies": movies, "joined": joined}


def reread_favourites(favourite_rows: DataFrame) -> DataFrame:
    """Render favourites as ``user<TAB>movie`` and read them back by the hand-off rules.

    Returns the ingest rows (status and re-read ids) plus ``sent_user_id`` and
    ``sent_movie_id``, the values that were rendered.
    """
    lines = favourite_rows.select(
        F.col("user_id").alias("sent_user_id"),
        F.col("movie_id").alias("sent_movie_id"),
        sinks.tsv_line("user_id", "movie_id").alias("line"),
    )
    return ingest.ingest_favourites(lines)


def reread_named_favourites(named_rows: DataFrame) -> DataFrame:
    """Render ``user<TAB>name`` lines and read them back by the named favourite rules."""
    lines = named_rows.select(
        F.col("user_id").alias("sent_user_id"),
        F.col("movie_id").alias("sent_movie_id"),
        F.col("movie_name").alias("sent_movie_name"),
        sinks.tsv_line("user_id", "movie_name").alias("line"),
    )
    return ingest.ingest_named_favourites(lines)


def like_count_stage(named_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like counts per title and the titled rows, from ok named favourite rows."""
    titled = popularity.extract_title(named_rows)
    return popularity.like_count_per_title(titled), titled


def counters_of(
    per_user: DataFrame,
    per_status: DataFrame,
    favourites_ingested: DataFrame,
    stage: dict[str, DataFrame],
) -> DataFrame:
    """All fifteen counters of the lenient favourite job followed by a name join."""
    return quality.combine(
        _status_counters(per_status),
        quality.max_rating_reducer_counters(per_user),
        quality.name_join_counters(favourites_ingested, stage["movies_ingested"]),
    )


# ---------------------------------------------------------------------------------------
# Jobs over line DataFrames, writing text hand-offs


def run_highest_rated_strict(legacy_lines: DataFrame, out: str) -> JobResult:
    """Strict favourite job: fails before writing anything if any rating is unparsable."""
    require_paths([], [out])
    sinks.refuse_existing(legacy_lines.sparkSession, out)
    result = materialize(strict_favourite_stage(legacy_lines))
    sinks.write_tsv(result, out, "user_id", "movie_id", ["user_id"], mode=sinks.CREATE)
    return JobResult(result, outputs={"favourites": out})


def run_highest_rated_lenient(rating_lines: DataFrame, out: str) -> JobResult:
    """Lenient favourite job: bad lines are skipped and counted; the output is replaced."""
    require_paths([], [out])
    combined, _ = lenient_favourite_stage(rating_lines)
    combined = materialize(combined)
    per_user, per_status = split_lenient_result(combined)
    result = favourites_of(per_user)
    sinks.write_tsv(result, out, "user_id", "movie_id", ["user_id"])
    counters = quality.combine(
        _status_counters(per_status), quality.max_rating_reducer_counters(per_user)
    )
    job = JobResult(result, counters, {"favourites": out})
    job.report()
    return job


def run_highest_rated_names(
    favourite_lines: DataFrame, movie_lines: DataFrame, out: str
) -> JobResult:
    """Name join job: favourite hand-off lines joined to the catalogue by exact id."""
    require_paths([], [out])
    favourites_in = ingest.ingest_favourites(favourite_lines)
    stage = name_join_stage(ingest.accepted(favourites_in), movie_lines)
    joined = materialize(stage["joined"])
    sinks.write_tsv(joined, out, "user_id", "movie_name", ["movie_id", "user_id"])
    counters = quality.name_join_counters(favourites_in, stage["movies_ingested"])
    job = JobResult(joined, counters, {"named_favourites": out})
    job.report()
    return job


def run_like_count_groups(named_lines: DataFrame, counts_out: str, groups_out: str) -> JobResult:
    """Like count job: counts per title, written, then titles grouped by count, written.

    Grouping starts only after the counts were written, so a failed count stops the job.
    """
    require_paths([], [counts_out, groups_out])
    named = ingest.accepted(ingest.ingest_named_favourites(named_lines))
    counts, _ = like_count_stage(named)
    return _write_counts_and_groups(counts, counts_out, groups_out)


def _write_counts_only(counts: DataFrame, counts_out: str) -> DataFrame:
    """Materialize like counts and write them as ``title<TAB>count`` lines by title."""
    counts = materialize(counts)
    sinks.write_tsv(counts, counts_out, "title", "like_count", ["title"])
    return counts


def run_like_counts(named_lines: DataFrame, counts_out: str) -> JobResult:
    """First half of the like count job: likes per title, written by title."""
    require_paths([], [counts_out])
    named = ingest.accepted(ingest.ingest_named_favourites(named_lines))
    counts, _ = like_count_stage(named)
    return JobResult(_write_counts_only(counts, counts_out), outputs={"like_counts": counts_out})


def _write_counts_and_groups(counts: DataFrame, counts_out: str, groups_out: str) -> JobResult:
    counts = _write_counts_only(counts, counts_out)
    groups = materialize(popularity.titles_by_like_count(counts))
    sinks.write_tsv(groups, groups_out, "like_count", "titles", ["like_count"])
    return JobResult(groups, outputs={"like_counts": counts_out, "like_groups": groups_out})


def run_like_groups_from_counts(like_count_lines: DataFrame, out: str) -> JobResult:
    """Second half of the like count job on its own: group like-count hand-off lines."""
    require_paths([], [out])
    counted = ingest.accepted(ingest.ingest_like_counts(like_count_lines))
    groups = materialize(popularity.titles_by_count_with_repeats(counted))
    sinks.write_tsv(groups, out, "like_count", "titles", ["like_count"])
    return JobResult(groups, outputs={"like_groups": out})


@dataclass
class Chain:
    """Lazy tables of the end-to-end chain, stage by stage."""

    favourites: DataFrame
    favourites_reread: DataFrame
    named_favourites: DataFrame
    named_reread: DataFrame
    like_counts: DataFrame
    like_groups: DataFrame
    counters: DataFrame


def favourites_chain(rating_lines: DataFrame, movie_lines: DataFrame) -> Chain:
    """Rating lines and catalogue lines to like groups, with every text hand-off applied.

    The favourite aggregate is materialized (it is read by the chain and the counters);
    everything after it is lazy and works on one row per user.
    """
    combined, _ = lenient_favourite_stage(rating_lines)
    per_user, per_status = split_lenient_result(materialize(combined))
    favourite_rows = favourites_of(per_user)
    favourites_reread = reread_favourites(favourite_rows)
    stage = name_join_stage(ingest.accepted(favourites_reread), movie_lines)
    named = stage["joined"]
    named_reread = reread_named_favourites(named)
    counts, _ = like_count_stage(ingest.accepted(named_reread))
    groups = popularity.titles_by_like_count(counts)
    counters = quality.combine(
        _status_counters(per_status),
        quality.max_rating_reducer_counters(per_user),
        quality.name_join_counters(favourites_reread, stage["movies_ingested"]),
    )
    return Chain(favourite_rows, favourites_reread, named, named_reread, counts, groups, counters)


def handoff_losses(chain: Chain) -> DataFrame:
    """Rows the chain loses at its two text hand-offs, with the stage that lost them."""
    lost_favourites = chain.favourites_reread.where(
        (F.col("status") != ingest.OK)
        | ~F.col("user_id").eqNullSafe(F.col("sent_user_id"))
        | ~F.col("movie_id").eqNullSafe(F.col("sent_movie_id"))
    ).select(
        F.lit("favourites").alias("stage"),
        F.col("sent_user_id").alias("user_id"),
        F.col("sent_movie_id").alias("movie_id"),
        F.lit(None).cast("string").alias("movie_name"),
    )
    lost_named = chain.named_reread.where(F.col("status") != ingest.OK).select(
        F.lit("named_favourites").alias("stage"),
        F.col("sent_user_id").alias("user_id"),
        F.col("sent_movie_id").alias("movie_id"),
        F.col("sent_movie_name").alias("movie_name"),
    )
    return lost_favourites.unionByName(lost_named)


def run_favourites_end_to_end(
    rating_lines: DataFrame, movie_lines: DataFrame, counts_out: str, groups_out: str
) -> JobResult:
    """Lenient favourites, name join and like count job as one run."""
    chain = favourites_chain(rating_lines, movie_lines)
    job = _write_counts_and_groups(chain.like_counts, counts_out, groups_out)
    job.counters = chain.counters
    job.report()
    return job


def run_favourite_names_end_to_end(
    rating_lines: DataFrame, movie_lines: DataFrame, out: str
) -> JobResult:
    """Lenient favourites and the name join as one run, writing ``user<TAB>name`` lines."""
    require_paths([], [out])
    chain = favourites_chain(rating_lines, movie_lines)
    named = materialize(chain.named_favourites)
    sinks.write_tsv(named, out, "user_id", "movie_name", ["movie_id", "user_id"])
    job = JobResult(named, chain.counters, {"named_favourites": out})
    job.report()
    return job


def run_like_groups_from_favourites(
    favourite_lines: DataFrame, movie_lines: DataFrame, counts_out: str, groups_out: str
) -> JobResult:
    """Name join, then the like count job on its ``user<TAB>name`` hand-off."""
    require_paths([], [counts_out, groups_out])
    favourites_in = ingest.ingest_favourites(favourite_lines)
    stage = name_join_stage(ingest.accepted(favourites_in), movie_lines)
    named = ingest.accepted(reread_named_favourites(stage["joined"]))
    counts, _ = like_count_stage(named)
    return _write_counts_and_groups(counts, counts_out, groups_out)


# ---------------------------------------------------------------------------------------
# Jobs over folders of text files


def highest_rated_strict(spark: SparkSession, ratings_in: str, out: str) -> JobResult:
    require_paths([ratings_in], [out])
    return run_highest_rated_strict(read_lines(spark, ratings_in), out)


def highest_rated_lenient(spark: SparkSession, ratings_in: str, out: str) -> JobResult:
    require_paths([ratings_in], [out])
    return run_highest_rated_lenient(read_lines(spark, ratings_in), out)


def highest_rated_names(
    spark: SparkSession, favourites_in: str, movies_in: str, out: str
) -> JobResult:
    require_paths([favourites_in, movies_in], [out])
    return run_highest_rated_names(
        read_lines(spark, favourites_in), read_lines(spark, movies_in), out
    )


def like_count_groups(
    spark: SparkSession, named_in: str, counts_out: str, groups_out: str
) -> JobResult:
    require_paths([named_in], [counts_out, groups_out])
    return run_like_count_groups(read_lines(spark, named_in), counts_out, groups_out)


def favourites_end_to_end(
    spark: SparkSession, ratings_in: str, movies_in: str, counts_out: str, groups_out: str
) -> JobResult:
    require_paths([ratings_in, movies_in], [counts_out, groups_out])
    return run_favourites_end_to_end(
        read_lines(spark, ratings_in), read_lines(spark, movies_in), counts_out, groups_out
    )
