"""Reports on movies, titles and genres over ratings, favourites and the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOWEST, HIGHEST = 0.5, 5.0


def latest_ratings(log: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: ``user_id, movie_id, rating, as_of, event_id``.

    The latest row by rating time (arrival time where that is missing) wins, then the greatest
    event id, so late rows don't replace newer ratings and resent copies change nothing.
    """
    newest = F.struct(F.coalesce("rated_at", "arrived_at").alias("as_of"), "event_id", "rating")
    return (
        log.where("movie_id is not null and rating is not null")
        .groupBy("user_id", "movie_id")
        .agg(F.max(newest).alias("newest"))
        .select("user_id", "movie_id", "newest.rating", "newest.as_of", "newest.event_id")
    )


def movie_rating_report(catalogue: DataFrame, latest: DataFrame, favourites: DataFrame) -> DataFrame:
    """Raters, mean rating and number of favourites of every movie in the catalogue.

    Only ratings on the scale from 0.5 to 5.0 count towards the first two.
    """
    rated = (
        latest.where(F.col("rating").between(LOWEST, HIGHEST))
        .groupBy("movie_id")
        .agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"))
    )
    favoured = favourites.groupBy("movie_id").agg(F.count("*").alias("favourites"))
    return (
        catalogue.select("movie_id", "movie_name")
        .join(rated, "movie_id", "left")
        .join(favoured, "movie_id", "left")
        .select(
            "movie_id",
            "movie_name",
            F.coalesce("raters", F.lit(0)).alias("raters"),
            "mean_rating",
            F.coalesce("favourites", F.lit(0)).alias("favourites"),
        )
    )


def genres_of(movie_name: Column) -> Column:
    """The distinct genres after a name's last comma, parted by ``|``; none without a comma."""
    listed = F.filter(F.array_distinct(F.split(F.substring_index(movie_name, ",", -1), r"\|")), lambda g: g != "")
    return F.when(movie_name.contains(","), listed).otherwise(F.array().cast("array<string>"))


def favourite_genres(named_favourites: DataFrame) -> DataFrame:
    """Users with a favourite of each genre, and the genre's most favoured movie.

    Users are counted per movie first, so only one row for each movie and genre is shuffled.
    """
    per_movie = named_favourites.groupBy("movie_id", "movie_name").agg(F.count("*").alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("less"), "movie_id", "movie_name")).alias("top")
    return (
        per_movie.select("*", F.explode(genres_of(F.col("movie_name"))).alias("genre"))
        .groupBy("genre")
        .agg(F.sum("n").alias("users"), top)
        .select(
            "genre",
            "users",
            F.col("top.movie_id").alias("top_movie_id"),
            F.col("top.movie_name").alias("top_movie_name"),
        )
    )


def utc_day(time: Column) -> Column:
    """A timestamp's day in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC."""
    return F.trunc(utc_day(time), "month")


def monthly_chart(likes: DataFrame, k: int) -> DataFrame:
    """The ``k`` titles with the most likes of each month, with their rank the month before.

    ``likes`` has one row per ``month, title`` with its ``like_count``, and is read more than once.
    Earlier ranks come from counting the titles that were ahead, so no month is ranked as a whole.
    """
    by_likes = Window.partitionBy("month").orderBy(F.desc("like_count"), "title")
    chart = likes.withColumn("rank", F.row_number().over(by_likes)).where(F.col("rank") <= k)
    earlier = likes.select(
        F.add_months("month", 1).alias("month"), F.col("title").alias("other"), F.col("like_count").alias("n")
    )
    own = earlier.select("month", F.col("other").alias("title"), F.col("n").alias("own"))
    charted = chart.select("month", "title").join(own, ["month", "title"])
    not_behind = (F.col("n") > F.col("own")) | (F.col("n") == F.col("own")) & (F.col("other") <= F.col("title"))
    previous = (
        earlier.join(F.broadcast(charted), "month")  # at most k rows a month
        .where(not_behind)
        .groupBy("month", "title")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return chart.join(previous, ["month", "title"], "left").select(
        "month", "rank", "title", "like_count", "previous_rank"
    )


def stale_favourites(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Users whose stored favourite lines (``user_id, movie_id``) disagree with a fresh run.

    ``status`` is ``missing`` if nothing is stored, ``orphaned`` if only stored lines exist, and
    ``changed`` if what is stored isn't exactly the fresh favourite.
    """
    kept = stored.groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("stored_movie_ids"))
    both = fresh.select("user_id", F.col("movie_id").alias("fresh_movie_id")).join(kept, "user_id", "full")
    status = (
        F.when(F.col("stored_movie_ids").isNull(), "missing")
        .when(F.col("fresh_movie_id").isNull(), "orphaned")
        .when(F.col("stored_movie_ids") != F.array("fresh_movie_id"), "changed")
    )
    return (
        both.withColumn("status", status)
        .where("status is not null")
        .withColumn("stored_movie_ids", F.coalesce("stored_movie_ids", F.array().cast("array<string>")))
        .select("user_id", "fresh_movie_id", "stored_movie_ids", "status")
    )
