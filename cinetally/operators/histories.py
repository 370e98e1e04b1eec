"""What the rating log tells about the order of events: sittings, and what was known at each rating.

Both follow one key (a user or a movie) through time. The rows are spread over range partitions of key and
time by :func:`~cinetally.operators.running.running_aggregate`, so an account with a third of all ratings is
not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.reports import HIGHEST, LOWEST
from cinetally.operators.running import running_aggregate

#: Rows that a task sorts at once. Long logs get more tasks, not larger ones.
TASK_ROWS = 1_000_000


def _tasks(log: DataFrame, rows_each: int = 1) -> int | None:
    """Tasks for ``rows_each`` rows per rating of the log; None if the session's usual number is enough."""
    needed = -(-log.count() * rows_each // TASK_ROWS)
    return needed if needed > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def rating_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's sittings: ratings that follow each other within ``gap_minutes``.

    A sitting is named by its first rating's time, which is carried along to the others. Resent events
    count once.
    """
    tasks = _tasks(log)
    events = log.where("rated_at is not null").select("user_id", "rated_at", "event_id", "movie_id")
    events = (events.repartition(tasks, "event_id") if tasks else events).dropDuplicates(["event_id"])
    order = ["rated_at", "event_id"]
    placed = running_aggregate(events, "user_id", order, "rated_at", "max", tasks, before="previous", after="latest")
    pause = F.unix_micros("rated_at") - F.unix_micros("previous")
    opens = F.col("previous").isNull() | (pause > gap_minutes * 60_000_000)
    placed = placed.withColumn("opened_at", F.when(opens, F.col("rated_at"))).drop("previous", "latest")
    sittings = running_aggregate(placed, "user_id", order, "opened_at", "max", tasks, before="earlier", after="started_at")
    if tasks:
        sittings = sittings.repartition(tasks, "user_id", "started_at")
    return (
        sittings.groupBy("user_id", "started_at")
        .agg(F.max("rated_at").alias("ended_at"), F.count("*").alias("ratings"), F.count_distinct("movie_id").alias("movies"))
        .select("user_id", "started_at", "ended_at", "ratings", "movies")
    )


def _known_before(rows: DataFrame, key: str, name: str, tasks: int | None) -> DataFrame:
    """``event_id, <name>_ratings, <name>_mean`` over the key's rows that arrived before each row's moment.

    Every row enters twice: as a question at its moment, and as an answer from its arrival on. At equal times
    questions come first, as only earlier arrivals are known.
    """
    entry = F.explode(
        F.array(
            F.struct(F.col("moment").alias("at"), F.lit(0).alias("known"), F.lit(0.0).alias("value")),
            F.struct(F.col("arrived_at").alias("at"), F.lit(1).alias("known"), F.col("rating").alias("value")),
        )
    )
    order = ["at", "known", "event_id"]
    timeline = rows.select(key, "event_id", entry.alias("entry")).select(key, "event_id", "entry.*")
    counts = [f"{name}_ratings", "total"]
    placed = running_aggregate(timeline, key, order, ["known", "value"], "sum", tasks, counts, ["known_after", "total_after"])
    n = F.col(f"{name}_ratings")
    return placed.where("known = 0").select("event_id", n.cast("long").alias(f"{name}_ratings"), F.when(n > 0, F.col("total") / n).alias(f"{name}_mean"))


def rating_features(log: DataFrame) -> DataFrame:
    """What was known about its user and its movie when each rating was given.

    A rating's moment is when it was given, or when it arrived if that was earlier or is all that is known.
    Only ratings that had arrived before count, so a model trained on these columns never sees the future.
    """
    rows = (
        log.where(F.col("movie_id").isNotNull() & F.col("rating").between(LOWEST, HIGHEST))
        .dropDuplicates(["event_id"])
        .select("event_id", "user_id", "movie_id", "rating", "arrived_at", F.least("rated_at", "arrived_at").alias("moment"))
    )
    tasks = _tasks(log, rows_each=2)
    by_user, by_movie = _known_before(rows, "user_id", "user", tasks), _known_before(rows, "movie_id", "movie", tasks)
    return (
        rows.select("event_id", "user_id", "movie_id", "rating")
        .join(by_user, "event_id")
        .join(by_movie, "event_id")
        .select("event_id", "user_id", "movie_id", "rating", "user_ratings", "user_mean", "movie_ratings", "movie_mean")
    )
