"""Popularity operators: likes per title and titles grouped by their like count.

A "like" is being someone's favourite. Titles are cut from movie names just after the
last ``)``, so different movies sharing a title and year merge into one count, stray
quotes stay, and names without any ``)`` are not counted.

Counting per title is a plain partially-aggregated ``groupBy``. Grouping titles by count
collects titles per count; the number of titles in one group is bounded by the number
of distinct titles (the catalogue), not by the number of ratings, and repeated titles
are collapsed with a multiplicity before they are shuffled. ``like_counts`` and the
array form of the groups are the shapes that scale; the space-joined string is the
report format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.text import title_of
from cinetally.operators.running import running_aggregate


def extract_title(named: DataFrame, name: str = "movie_name") -> DataFrame:
    """Rows whose name contains ')', with ``title`` replacing the name."""
    return (
        named.withColumn("title", title_of(name))
        .where(F.col("title").isNotNull())
        .drop(name)
    )


def like_count_per_title(titled: DataFrame) -> DataFrame:
    """Rows per title (repeats count; users are not deduplicated)."""
    return titled.groupBy("title").agg(F.count(F.lit(1)).alias("like_count"))


def _entries_in_title_order(rows: DataFrame, *extra: str) -> DataFrame:
    """Per ``like_count``: ``_entries``, its rows as ``(title, *extra)`` structs in title order.

    Most titles usually share one like count (1), so gathering and sorting a group in
    one task would put nearly all titles there. Instead rows are range-partitioned on
    (like_count, title); each partition sorts its own run of a group, and a group is
    assembled from at most one run per partition, in partition order. Range partitions
    stay in key order when adaptive execution merges neighbours, so the runs line up.
    """
    runs = (
        rows.repartitionByRange("like_count", "title")
        .withColumn("_part", F.spark_partition_id())
        .groupBy("like_count", "_part")
        .agg(F.array_sort(F.collect_list(F.struct("title", *extra))).alias("_run"))
    )
    return runs.groupBy("like_count").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_part", "_run"))), lambda run: run["_run"]
            )
        ).alias("_entries")
    )


def titles_by_like_count_array(like_counts: DataFrame) -> DataFrame:
    """Per like count: the array of its titles in code point order and their number."""
    entries = _entries_in_title_order(like_counts.select("like_count", "title"))
    titles = F.transform("_entries", lambda entry: entry["title"])
    return entries.select(
        "like_count", titles.alias("titles"), F.size("_entries").cast("bigint").alias("n_titles")
    )


def titles_by_like_count(like_counts: DataFrame, with_size: bool = False) -> DataFrame:
    """Per like count: its titles in code point order joined by single spaces."""
    groups = titles_by_like_count_array(like_counts)
    columns = ["like_count", F.array_join("titles", " ").alias("titles")]
    if with_size:
        columns.append("n_titles")
    return groups.select(*columns)


def titles_by_count_with_repeats(counted: DataFrame) -> DataFrame:
    """Group (title, like_count) rows by count, one entry per row, titles may repeat.

    Repeats are first collapsed to (count, title, multiplicity) by a partially
    aggregated count, so a title listed on a third of all lines is shuffled once per
    task, then expanded again when the group's text is built.
    """
    distinct = counted.groupBy("like_count", "title").agg(F.count(F.lit(1)).alias("_times"))
    entries = _entries_in_title_order(distinct, "_times")
    repeated = F.transform(
        "_entries", lambda entry: F.array_repeat(entry["title"], entry["_times"].cast("int"))
    )
    return entries.select("like_count", F.array_join(F.flatten(repeated), " ").alias("titles"))


def top_titles(like_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most liked titles, ties broken by title; ranks 1..k are consecutive.

    Spark plans ``orderBy().limit(k)`` as a per-task top-k followed by one merge of at
    most k rows per task, so nothing but k rows per task is moved.
    """
    top = like_counts.orderBy(F.col("like_count").desc(), F.col("title").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("like_count").desc(), F.col("title").asc()))
    return top.select(rank.cast("int").alias("rank"), "title", "like_count")


def merged_title_likes(titled_favourites: DataFrame) -> DataFrame:
    """Titles reached through two or more distinct movie ids, with likes and those ids."""
    return (
        titled_favourites.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("like_count"),
            F.array_sort(F.collect_set("movie_id")).alias("movie_ids"),
        )
        .where(F.size("movie_ids") >= 2)
    )


def like_count_changes(changes: DataFrame, titles: DataFrame, order: list[str]) -> DataFrame:
    """Each title's like count after every favourite change that moves it, in ``order``.

    ``changes`` holds ``previous_movie_id, movie_id`` and the ``order`` columns, one row
    per change of some user's favourite (see
    :func:`~cinetally.operators.favourites.favourite_changes`); ``titles`` maps
    ``movie_id`` to ``title``. The previous favourite's title loses a like and the new
    one gains it; a change between two movies with the same title moves nothing and is
    left out. Returns ``title, *order, like_count``. The running count per title is a
    range-chunked :func:`~cinetally.operators.running.running_aggregate`, so a title that
    a third of all users move to or from is spread over many tasks.
    """
    moves = F.array(
        F.struct(F.col("previous_movie_id").alias("movie_id"), F.lit(-1).alias("delta")),
        F.struct(F.col("movie_id"), F.lit(1).alias("delta")),
    )
    deltas = (
        changes.select(*order, F.inline(moves))
        .join(titles.where(F.col("title").isNotNull()).select("movie_id", "title"), "movie_id")
        .groupBy("title", *order)
        .agg(F.sum("delta").cast("bigint").alias("delta"))
        .where(F.col("delta") != 0)
    )
    running = running_aggregate(deltas, "title", order, "delta", "sum")
    return running.select("title", *order, F.col("after").alias("like_count"))


def like_count_peaks(history: DataFrame, order: list[str]) -> DataFrame:
    """Each title's highest like count in a like-count history and where it first reached it.

    One aggregate per title, ``min(struct(-like_count, *order))``, combined per task before
    the shuffle: returns ``title, peak_like_count, *order`` of the earliest row at the peak.
    """
    first_peak = F.struct((-F.col("like_count")).alias("_neg"), *[F.col(c) for c in order])
    return (
        history.groupBy("title")
        .agg(F.min(first_peak).alias("_peak"))
        .select(
            "title",
            (-F.col("_peak._neg")).alias("peak_like_count"),
            *[F.col(f"_peak.{c}").alias(c) for c in order],
        )
    )
