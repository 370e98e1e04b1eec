"""Catalogue operators: one name per movie id, and the favourite-to-name join.

Movie ids are exact text (``01`` and ``1`` differ; an empty id is an id). A catalogue
id listed more than once keeps its greatest name in code point order, so the join is
many-to-one and never multiplies favourite rows.

The catalogue does not grow with the rating data, but the join strategy is still left
to Spark: adaptive execution turns it into a broadcast hash join when the deduplicated
catalogue measures small at run time, and into a sort-merge join (with skew splitting
for a movie that a third of all users favour) when it does not. A forced broadcast
hint would fail on a catalogue that outgrows executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import title_of


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id: its greatest name and ``listings``, the rows that named it."""
    return movies.groupBy("movie_id").agg(
        F.max("movie_name").alias("movie_name"), F.count(F.lit(1)).alias("listings")
    )


def merge_listings(listings: DataFrame) -> DataFrame:
    """Each movie's newest name, ``movie_name``, and its ``first_name``.

    Listings apply by file name, then line, so dated update files follow the main one. An empty
    name never replaces a name; both columns are empty for a movie that never had one.
    """
    place = F.when(F.col("movie_name") != "", F.struct("file_name", "line_no", "movie_name"))
    return (
        listings.groupBy("movie_id")
        .agg(F.max(place).alias("last"), F.min(place).alias("first"))
        .select(
            "movie_id",
            F.coalesce("last.movie_name", F.lit("")).alias("movie_name"),
            F.coalesce("first.movie_name", F.lit("")).alias("first_name"),
        )
    )


def catalogue_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Ids listed more than once, with the competing name count and the kept name."""
    return (
        movies.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("movie_name").alias("distinct_names"),
            F.max("movie_name").alias("kept_name"),
        )
        .where(F.col("rows") > 1)
    )


def join_movie_names(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner equi-join of favourites to the deduplicated catalogue on the exact movie id.

    Repeated favourite rows stay repeated; ids missing from the catalogue give no row.
    """
    names = dedupe_movies(movies).select("movie_id", "movie_name")
    return favourites.join(names, "movie_id", "inner").select(
        *[c for c in favourites.columns if c != "movie_id"], "movie_id", "movie_name"
    )


def unmatched_movie_keys(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct movie ids found on only one side of the name join.

    ``missing_side`` is ``catalogue`` for ids only favourites use and ``favourites`` for
    catalogue ids nobody favours. Both sides are tagged and unioned, then one grouped
    pass (partially aggregated per task) tells which sides each id came from; this
    replaces two distincts and a full outer join.
    """
    tagged = favourites.select("movie_id", F.lit(1).alias("_side")).unionByName(
        movies.select("movie_id", F.lit(2).alias("_side"))
    )
    return (
        tagged.groupBy("movie_id")
        .agg(F.bit_or("_side").alias("_sides"))
        .where(F.col("_sides") != 3)
        .select(
            "movie_id",
            F.when(F.col("_sides") == 1, "catalogue").otherwise("favourites").alias("missing_side"),
        )
    )


def unknown_favourite_movies(favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """Favourite rows whose movie id the catalogue does not list."""
    return favourites.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        *favourites.columns
    )


def catalogue_titles(movies: DataFrame) -> DataFrame:
    """Every deduplicated movie with the title a like count would use (null without ')')."""
    return dedupe_movies(movies).select(
        "movie_id", "movie_name", title_of("movie_name").alias("title")
    )


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles held by two or more distinct movie ids, with those ids in order."""
    return (
        catalogue_titles(movies)
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        )
        .where(F.col("movies") >= 2)
    )
