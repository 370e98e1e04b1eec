"""Data-quality counters of the favourite and name-join jobs.

Counters are computed with aggregates over the jobs' own tables, not accumulators, so
they are exact and unaffected by task retries. All fifteen counters are always
reported, zeros included, as ``counter_group, counter_name, value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.sources.ingest import BAD_RATING, HEADER, OK, SHORT

RATINGS_MAPPER = "RatingsMapper"
MAX_RATING_REDUCER = "MaxRatingReducer"
MOVIES_MAPPER = "MoviesMapper"
USER_MAX_MOVIE_MAPPER = "UserMaxMovieMapper"
JOIN_REDUCER = "JoinReducer"

# Counter names per group, in report order.
COUNTERS = {
    RATINGS_MAPPER: ["HeaderSkipped", "InvalidLines", "ValidLines", "InvalidRatings"],
    MAX_RATING_REDUCER: ["InvalidValues", "InvalidRatings", "OutputRecords", "NoMaxFound"],
    MOVIES_MAPPER: ["HeaderSkipped", "InvalidLines", "ValidLines"],
    USER_MAX_MOVIE_MAPPER: ["InvalidLines", "ValidLines"],
    JOIN_REDUCER: ["OutputRecords", "NoJoin"],
}


def counter_rows(group: str, values: dict[str, Column], source: DataFrame) -> DataFrame:
    """One aggregate pass over ``source``, unpivoted to one row per counter."""
    row = source.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in values.items()])
    return row.unpivot([], list(values), "counter_name", "value").select(
        F.lit(group).alias("counter_group"), "counter_name", "value"
    )


def _status_count(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def ratings_mapper_counters(ingested_ratings: DataFrame) -> DataFrame:
    """HeaderSkipped, InvalidLines, ValidLines and InvalidRatings of lenient rating ingest."""
    return counter_rows(
        RATINGS_MAPPER,
        {
            "HeaderSkipped": _status_count(HEADER),
            "InvalidLines": _status_count(SHORT),
            "ValidLines": _status_count(OK),
            "InvalidRatings": _status_count(BAD_RATING),
        },
        ingested_ratings,
    )


def max_rating_reducer_counters(user_best: DataFrame) -> DataFrame:
    """Favourite counters from per-user results (``best_item`` null means no winner)."""
    return counter_rows(
        MAX_RATING_REDUCER,
        {
            "InvalidValues": F.lit(0),
            "InvalidRatings": F.lit(0),
            "OutputRecords": F.count_if(F.col("best_item").isNotNull()),
            "NoMaxFound": F.count_if(F.col("best_item").isNull()),
        },
        user_best,
    )


def _per_status_and_key(ingested: DataFrame) -> DataFrame:
    """Line count per ``(status, movie id of an ok line)``: one row per id, plus one per status.

    Both the status counters and the join counters follow from this one aggregate.
    """
    key = F.when(F.col("status") == OK, F.col("movie_id")).alias("movie_key")
    return ingested.groupBy("status", key).agg(F.count(F.lit(1)).alias("n"))


def name_join_counters(favourites_ingested: DataFrame, movies_ingested: DataFrame) -> DataFrame:
    """MoviesMapper, UserMaxMovieMapper and JoinReducer counters of one name join.

    ``OutputRecords`` is the number of ok favourite rows whose movie id is catalogued (the
    join is many-to-one), and ``NoJoin`` the number of distinct ids found on one side only.
    All come from a full outer join of the per-id summaries, which hold one row per
    distinct movie id, so a movie that many users favour is still one row. Lines without an
    id match nothing there and keep their own rows, so each input is scanned once.
    """
    favoured = _per_status_and_key(favourites_ingested).toDF("user_status", "movie_key", "user_lines")
    listed = _per_status_and_key(movies_ingested).toDF("movie_status", "movie_key", "movie_lines")
    both = favoured.join(listed, "movie_key", "full")

    def total(side: str, status: str) -> Column:
        return F.sum(F.when(F.col(f"{side}_status") == status, F.col(f"{side}_lines")))

    one_sided = F.col("user_status").isNull() | F.col("movie_status").isNull()
    matched = F.col("user_status").isNotNull() & F.col("movie_status").isNotNull()
    values = {
        (MOVIES_MAPPER, "HeaderSkipped"): total("movie", HEADER),
        (MOVIES_MAPPER, "InvalidLines"): total("movie", SHORT),
        (MOVIES_MAPPER, "ValidLines"): total("movie", OK),
        (USER_MAX_MOVIE_MAPPER, "InvalidLines"): total("user", SHORT),
        (USER_MAX_MOVIE_MAPPER, "ValidLines"): total("user", OK),
        (JOIN_REDUCER, "OutputRecords"): F.sum(F.when(matched, F.col("user_lines"))),
        (JOIN_REDUCER, "NoJoin"): F.count_if(F.col("movie_key").isNotNull() & one_sided),
    }
    counted = F.array(
        *[
            F.struct(
                F.lit(group).alias("counter_group"),
                F.lit(name).alias("counter_name"),
                F.coalesce(value, F.lit(0)).cast("bigint").alias("value"),
            )
            for (group, name), value in values.items()
        ]
    )
    return both.agg(counted.alias("counters")).select(F.inline("counters"))


def copied_rows(rows: DataFrame, count_column: str = "copies") -> DataFrame:
    """Rows stored more than once, each once with how many times it is stored.

    Rows are grouped on every column, so two rows that share an id but differ in any
    value show up separately instead of being taken for copies. The count is combined per
    task before the shuffle, so a row resent millions of times costs one row per task.
    """
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias(count_column))
        .where(F.col(count_column) > 1)
    )


def combine(*counter_tables: DataFrame) -> DataFrame:
    """Union counter tables into one report."""
    result = counter_tables[0]
    for table in counter_tables[1:]:
        result = result.unionByName(table)
    return result
