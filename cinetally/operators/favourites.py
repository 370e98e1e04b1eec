"""Each user's favourite item: the argmax of a score per user.

Works on any (user, item, score) table; column names are parameters. A score can win
only when it exceeds the smallest positive double and is not NaN: zero, negatives,
-Infinity and NaN never win, +Infinity does (Spark orders NaN above every number, so
NaN is excluded explicitly). Ties go to the smallest item id in code point order, which
makes the result independent of row order, copies and partitioning.

The favourite is one aggregate, ``min(struct(-score, item))`` per user, planned as a
partial aggregate before the shuffle: a user holding a third of all rows still sends at
most one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.running import running_aggregate

SMALLEST_POSITIVE_DOUBLE = 4.9e-324


def is_eligible(score: Column | str = "rating", item: Column | str | None = "movie_id") -> Column:
    """True for rows whose score can make the item a favourite."""
    score = F.col(score) if isinstance(score, str) else score
    condition = score.isNotNull() & (score > F.lit(SMALLEST_POSITIVE_DOUBLE)) & ~F.isnan(score)
    if item is not None:
        item = F.col(item) if isinstance(item, str) else item
        condition = item.isNotNull() & condition
    return F.coalesce(condition, F.lit(False))


def eligible_ratings(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", score: str = "rating"
) -> DataFrame:
    """Rows whose score can win; all columns kept, copies kept."""
    return ratings.where(is_eligible(score, item))


def _best(item: str, score: str) -> Column:
    """Aggregate giving (negated top score, smallest item at that score) over eligible rows."""
    key = F.struct((-F.col(score)).alias("neg_score"), F.col(item).alias("item"))
    return F.min(F.when(is_eligible(score, item), key))


def user_best(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", score: str = "rating"
) -> DataFrame:
    """Per user with any row: ``rows``, ``top_score`` and ``best_item`` (null without a winner)."""
    return (
        ratings.groupBy(user)
        .agg(F.count(F.lit(1)).alias("rows"), _best(item, score).alias("_best"))
        .select(
            user,
            "rows",
            (-F.col("_best.neg_score")).alias("top_score"),
            F.col("_best.item").alias("best_item"),
        )
    )


def favourite_per_user(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", score: str = "rating"
) -> DataFrame:
    """One row per user with an eligible row: ``user, item`` of the greatest score."""
    return (
        eligible_ratings(ratings, user, item, score)
        .groupBy(user)
        .agg(_best(item, score).alias("_best"))
        .select(user, F.col("_best.item").alias(item))
    )


def users_without_favourite(
    ratings: DataFrame,
    user: str = "user_id",
    item: str | None = "movie_id",
    score: str = "rating",
    rows_column: str = "rows",
) -> DataFrame:
    """Users that have rows but none that can win, with their row count."""
    return (
        ratings.groupBy(user)
        .agg(
            F.count(F.lit(1)).alias(rows_column),
            F.bool_or(is_eligible(score, item)).alias("_any"),
        )
        .where(~F.col("_any"))
        .select(user, rows_column)
    )


def top_items(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", score: str = "rating"
) -> DataFrame:
    """Distinct items per user that reach that user's top eligible score.

    Items are first collapsed per (user, item) and each user's top score comes from a
    partially aggregated ``max``. The items are then matched to it on (user, score), so
    a user with a third of all rows has their items spread over partitions by score
    instead of being sorted in one window task.
    """
    per_item = (
        eligible_ratings(ratings, user, item, score)
        .groupBy(user, item)
        .agg(F.max(score).alias("top_score"))
    )
    top = per_item.groupBy(user).agg(F.max("top_score").alias("top_score"))
    return per_item.join(top, [user, "top_score"])


def favourite_with_rating(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", score: str = "rating"
) -> DataFrame:
    """Favourite per user with ``top_rating`` and ``tied_movies``, the items sharing it."""
    return (
        top_items(ratings, user, item, score)
        .groupBy(user)
        .agg(
            F.min(item).alias(item),
            F.max("top_score").alias("top_rating"),
            F.count(F.lit(1)).alias("tied_movies"),
        )
        .select(user, item, "top_rating", "tied_movies")
    )


def tied_top_movies(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", score: str = "rating"
) -> DataFrame:
    """Users whose top score is shared by two or more items, listing them in order."""
    return (
        top_items(ratings, user, item, score)
        .groupBy(user)
        .agg(
            F.max("top_score").alias("top_rating"),
            F.count(F.lit(1)).alias("_tied"),
            F.array_sort(F.collect_list(item)).alias("movie_ids"),
        )
        .where(F.col("_tied") >= 2)
        .select(user, "top_rating", "movie_ids")
    )


def favourite_count_per_item(
    favourites: DataFrame, item: str = "movie_id", count_column: str = "users"
) -> DataFrame:
    """How many users have each item as their favourite."""
    return favourites.groupBy(item).agg(F.count(F.lit(1)).alias(count_column))


def favourite_changes(
    ratings: DataFrame,
    order: list[str],
    user: str = "user_id",
    item: str = "movie_id",
    score: str = "rating",
    partitions: int | None = None,
) -> DataFrame:
    """Every row, in ``order`` per user, after which the user's favourite item changes.

    Returns ``user, *order, previous_<item>, item``: the favourite before the row (null
    for a user's first favourite) and after it. Only the item matters: a higher score for
    the current favourite is not a change. The last change of each user is that user's
    :func:`favourite_per_user`.

    The running favourite is a :func:`~cinetally.operators.running.running_aggregate`
    of ``min(struct(-score, item))``, spread over range partitions of ``(user, *order)``
    so that an account holding a third of the log is not one task.
    """
    keys = [user, *order]
    best = F.struct((-F.col(score)).alias("neg_score"), F.col(item).alias("item"))
    rows = eligible_ratings(ratings, user, item, score).select(*keys, item, score, best.alias("_best"))
    # Item and score break ties between rows at the same position in ``order``.
    running = running_aggregate(rows, user, [*order, item, score], "_best", "min", partitions)
    previous = f"previous_{item}"
    return running.select(
        *keys,
        F.col("before.item").alias(previous),
        F.col("after.item").alias(item),
    ).where(F.col(previous).isNull() | (F.col(previous) != F.col(item)))
