"""Which movies users' favourites move towards.

A user's favourite moves when they rate another movie higher than any before. Movies hand their rank on along
these moves, as pages do along links, so a movie ranks high if favourites of high rank move to it.

Ranks are what is left of a series: every movie starts with the same amount and passes on a fixed part of what
it gets. Movies that nobody leaves would hand theirs to all movies alike, which only scales the result; so
they keep it, and the sum is brought to one at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators.favourites import eligible_ratings
from cinetally.session import materialize

PASSED_ON = 0.85
#: The series ends when a step moves less than this part of all ranks.
NEGLIGIBLE = 1e-12
#: Steps that are planned together, between two looks at how much still moves.
STEPS = 6


def favourites_in_turn(log: DataFrame) -> DataFrame:
    """``user_id, movie_id, previous_movie_id``: every favourite a user has had, and the one before.

    Of equal ratings the first to arrive keeps the place. A rating can only make a favourite when it is a
    user's first of that height, so one row for each user and height is enough, however many ratings they have.
    """
    first = F.min(F.struct("arrived_at", "event_id", "movie_id")).alias("first")
    heights = eligible_ratings(log).groupBy("user_id", "rating").agg(first)
    in_turn = Window.partitionBy("user_id").orderBy("first.arrived_at", "first.event_id")
    best_before = F.max("rating").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    return (
        heights.withColumn("best_before", best_before)
        .where("best_before is null or rating > best_before")
        .select("user_id", F.col("first.movie_id").alias("movie_id"), F.lag("first.movie_id").over(in_turn).alias("previous_movie_id"))
    )


def _ranks(movies: DataFrame, moves: DataFrame) -> DataFrame:
    """``movie_id, rank`` of every movie; ranks add up to one."""
    onward = materialize(
        moves.groupBy("previous_movie_id")
        .agg(F.sum("n").alias("all"), F.collect_list(F.struct("movie_id", "n")).alias("to"))
        .select(F.col("previous_movie_id").alias("movie_id"), "all", "to")
    )
    state = materialize(movies.select("movie_id", F.lit(1.0).alias("moving"), F.lit(1.0).alias("weight")))
    while True:
        for _ in range(STEPS):
            stays = F.array(F.struct("movie_id", F.lit(0.0).alias("moving"), "weight"))
            passed = F.transform(
                F.coalesce("to", F.array().cast("array<struct<movie_id:string,n:bigint>>")),
                lambda t: F.struct(
                    t["movie_id"].alias("movie_id"),
                    (PASSED_ON * F.col("moving") * t["n"] / F.col("all")).alias("moving"),
                    (PASSED_ON * F.col("moving") * t["n"] / F.col("all")).alias("weight"),
                ),
            )
            state = (
                state.join(onward, "movie_id", "left")
                .select(F.inline(F.concat(stays, passed)))
                .groupBy("movie_id")
                .agg(F.sum("moving").alias("moving"), F.sum("weight").alias("weight"))
            )
        state = materialize(state)
        moving, weight = state.agg(F.sum("moving"), F.sum("weight")).first()
        if not weight or moving <= NEGLIGIBLE * weight:
            return state.select("movie_id", (F.col("weight") / (weight or 1.0)).alias("rank"))


def favourite_flow_rank(log: DataFrame) -> DataFrame:
    """``movie_id, rank, moves_in, moves_out`` of every movie that was ever a favourite."""
    turns = materialize(favourites_in_turn(log))
    moved = F.col("previous_movie_id") != F.col("movie_id")
    moves = materialize(turns.where(moved).groupBy("previous_movie_id", "movie_id").agg(F.count("*").alias("n")))
    ends = F.array(
        F.struct(F.col("movie_id").alias("movie_id"), F.col("n").alias("moves_in"), F.lit(0).cast("long").alias("moves_out")),
        F.struct(F.col("previous_movie_id").alias("movie_id"), F.lit(0).cast("long").alias("moves_in"), F.col("n").alias("moves_out")),
    )
    counts = moves.select(F.inline(ends)).groupBy("movie_id").agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    none = F.lit(0).cast("long")
    return (
        _ranks(turns.select("movie_id").distinct(), moves)
        .join(counts, "movie_id", "left")
        .select("movie_id", "rank", F.coalesce("moves_in", none).alias("moves_in"), F.coalesce("moves_out", none).alias("moves_out"))
    )
