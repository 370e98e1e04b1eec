"""Reports from stored sketches, which can be merged without going back to the ratings.

* :func:`monthly_rating_summaries` keeps a quantile sketch for each movie and month, and
  :func:`rating_quantiles` merges them into years.
* :func:`genre_audience_overlap` keeps a set sketch of each movie's users, merges them by genre, and
  intersects genres without comparing lists of users.

A sketch's size is bounded by a parameter, however many ratings it stands for, and partial sketches are built
in each task, so a movie or an account with a third of all ratings is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.favourites import eligible_ratings
from cinetally.operators.reports import HIGHEST, LOWEST, genres_of, utc_month

#: Size parameter of the quantile sketches: ranks are off by less than 1 % of the ratings.
QUANTILE_ITEMS = 400
#: Logarithm of the entries in a set sketch: counts are off by about 0.6 % of either audience.
SET_ENTRIES = 15
QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


def monthly_rating_summaries(log: DataFrame) -> DataFrame:
    """``movie_id, month, ratings, sketch`` over the ratings from 0.5 to 5.0, resent events counted once."""
    rated = F.col("rating").between(LOWEST, HIGHEST)
    return (
        log.where(rated & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy("movie_id", utc_month(F.col("rated_at")).alias("month"))
        .agg(F.count("*").alias("ratings"), F.kll_sketch_agg_double("rating", F.lit(QUANTILE_ITEMS)).alias("sketch"))
    )


def rating_quantiles(summaries: DataFrame) -> DataFrame:
    """The quartiles of each movie's ratings by month and by year, from the monthly summaries alone."""
    months = summaries.select("movie_id", F.lit("month").alias("period"), F.col("month").alias("starts_on"), "ratings", "sketch")
    years = (
        summaries.groupBy("movie_id", F.trunc("month", "year").alias("starts_on"))
        .agg(F.sum("ratings").alias("ratings"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_ITEMS)).alias("sketch"))
        .select("movie_id", F.lit("year").alias("period"), "starts_on", "ratings", "sketch")
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUARTILES.items()]
    return months.union(years).select("movie_id", "period", "starts_on", "ratings", *quartiles)


def genre_audience_overlap(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimated users in either and in both audiences of every two genres.

    An audience is everyone with a rating, of those that can make a favourite, for a movie of the genre.
    """
    per_movie = eligible_ratings(log).groupBy("movie_id").agg(F.theta_sketch_agg("user_id", F.lit(SET_ENTRIES)).alias("users"))
    genres = catalogue.select("movie_id", F.explode(genres_of(F.col("movie_name"))).alias("genre"))
    audiences = per_movie.join(genres, "movie_id").groupBy("genre").agg(F.theta_union_agg("users", F.lit(SET_ENTRIES)).alias("users"))
    # There are few genres, so their sketches fit into one row, where each one meets those after it.
    listed = audiences.agg(F.sort_array(F.collect_list(F.struct("genre", "users"))).alias("genres"))
    return (
        listed.select("genres", F.posexplode("genres").alias("place", "a"))
        .select("a", F.explode(F.slice("genres", F.col("place") + 2, F.size("genres"))).alias("b"))
        .select(
            F.col("a.genre").alias("genre_a"),
            F.col("b.genre").alias("genre_b"),
            F.theta_sketch_estimate(F.theta_union("a.users", "b.users", F.lit(SET_ENTRIES))).alias("users_either"),
            F.theta_sketch_estimate(F.theta_intersection("a.users", "b.users")).alias("users_both"),
        )
    )
