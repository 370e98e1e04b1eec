"""Where likes come from, and which movies are liked together.

A like is a user's favourite movie, so every user has at most one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.favourites import is_eligible, top_items
from cinetally.operators.reports import genres_of, utc_month
from cinetally.session import materialize


def likes_with_origin(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``user_id, genres, month, source`` of every like of a catalogue movie.

    Month and source are those of the first event that gave the favourite its winning rating. Favourite and
    event are found together, as the least row of each user by rating, movie, arrival and event.
    """
    best = F.struct(
        (-F.col("rating")).alias("less"), "movie_id", "arrived_at", "event_id", utc_month(F.col("rated_at")).alias("month"), "source"
    )
    likes = log.where(is_eligible()).groupBy("user_id").agg(F.min(best).alias("best"))
    genres = catalogue.select("movie_id", genres_of(F.col("movie_name")).alias("genres"))
    return likes.select("user_id", "best.movie_id", "best.month", "best.source").join(genres, "movie_id").drop("movie_id")


def likes_cube(likes: DataFrame) -> DataFrame:
    """Users by genre, month and source, with the subtotals over any of the three.

    A like with several genres counts once where all genres are taken together: it gets a row for each
    genre and one for the total, and only month and source are cubed. The flags tell a subtotal's null from
    a missing value.
    """
    total = F.struct(F.lit(None).cast("string").alias("genre"), F.lit(True).alias("all_genres"))
    each = F.transform("genres", lambda g: F.struct(g.alias("genre"), F.lit(False).alias("all_genres")))
    rows = likes.select("month", "source", F.inline(F.concat(each, F.array(total))))
    by = ["genre", "all_genres"]
    sets = [[*by, "month", "source"], [*by, "month"], [*by, "source"], by]
    return rows.groupingSets(sets, *by, "month", "source").agg(
        F.grouping("month").cast("boolean").alias("all_months"),
        F.grouping("source").cast("boolean").alias("all_sources"),
        F.count("*").alias("users"),
    ).select("genre", "month", "source", "all_genres", "all_months", "all_sources", "users")


def liked_together(log: DataFrame, percent: int = 1) -> DataFrame:
    """``movie_ids, users``: sets of movies that ``percent`` in a hundred users all have among their top-rated ones.

    Found by frequent-pattern growth: each task grows the sets that end in its own movies.
    """
    baskets = materialize(top_items(log).groupBy("user_id").agg(F.collect_set("movie_id").alias("items")))
    users = baskets.count()
    needed = max(-(-users * percent // 100), 1)
    # Half a user below the limit, so rounding can't move it.
    growth = FPGrowth(itemsCol="items", minSupport=min((needed - 0.5) / max(users, 1), 1.0), minConfidence=1.0)
    sets = growth.fit(baskets).freqItemsets.where(F.size("items") > 1)
    return sets.select(F.sort_array("items").alias("movie_ids"), F.col("freq").alias("users"))
