"""Daily counts from a stream that is stopped and resumed, and from a whole log."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from compare import differences

from cinetally.plans import expected_sql, streams
from cinetally.streaming import daily, log_stream

SCHEMA = "event_id bigint, user_id string, rated_at timestamp, arrived_at timestamp"


def at(day, hour=12):
    return datetime(2024, 5, 1, tzinfo=timezone.utc) + timedelta(days=day - 1, hours=hour)


# Made-up events in the order of arrival; event 1 is sent again in a later wave.
WAVES = [
    [(1, "a", at(1), at(1)), (1, "a", at(1), at(1)), (2, "a", None, at(2)), (3, "b", at(9), at(2))],
    [(1, "a", at(1), at(1)), (4, "b", at(1), at(8, 23)), (5, "b", at(1, 0), at(9, 0))],
    [(6, "c", at(1, 23), at(30)), (5, "b", at(1, 0), at(9, 0)), (7, "c", at(30), at(30))],
]


def test_late_ratings_are_kept_apart_across_restarts(spark, workdir):
    landing, root, checkpoint = (os.path.join(workdir, n) for n in ("landing", "tables", "checkpoint"))
    for index, wave in enumerate(WAVES):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave={index}")
        stream = log_stream.read_parquet_stream(spark, landing, "*.parquet").drop("wave")
        query, tables = daily.run_daily_counts(stream, root, checkpoint)
        query.awaitTermination()
    found = {tuple(r) for r in tables.daily(spark).collect()}
    assert found == {(date(2024, 5, 1), 2, 2), (date(2024, 5, 2), 1, 0), (date(2024, 5, 9), 1, 0), (date(2024, 5, 30), 1, 0)}
    late = tables.late_ratings(spark)
    assert late.columns == ["event_id", "user_id", "rated_at", "arrived_at"]
    assert sorted(r.event_id for r in late.collect()) == [5, 6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log(spark, test_data, folder):
    path = f"{test_data}/{folder}"
    assert differences(streams.daily_ratings_stream(spark, path), path, streams.DAILY_RATINGS_SQL) == ""


def test_tables_stored_as_folders_are_streamed_whole(spark, test_data, workdir):
    for name in ("rating_log", "movie_lines", "named_favourite_lines"):
        rows = spark.read.parquet(f"{test_data}/sf0.01/{name}.parquet")
        rows.repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for name, sql in {
        "daily_ratings_stream": streams.DAILY_RATINGS_SQL,
        "streaming_favourite_per_user": expected_sql.FAVOURITE_PER_USER_SQL,
        "streaming_named_favourites": expected_sql.FAVOURITE_NAMES_FROM_LOG_SQL,
        "streaming_like_groups_from_log": expected_sql.LIKE_GROUPS_FROM_LOG_SQL,
        "streaming_like_counts": expected_sql.LIKE_COUNT_PER_TITLE_SQL,
    }.items():
        assert differences(getattr(streams, name)(spark, workdir), f"{test_data}/sf0.01", sql) == "", name
