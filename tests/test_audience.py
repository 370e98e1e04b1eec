"""Likes, sittings and sketches over small hand-made logs, and within their error bounds on whole ones."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinetally.operators.favourites import top_items
from cinetally.operators.histories import rating_features, rating_sessions
from cinetally.operators.likes import liked_together, likes_cube
from cinetally.operators.reports import genres_of
from cinetally.plans import tables

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
EVENTS = "event_id long, user_id string, movie_id string, rating double, rated_at timestamp, arrived_at timestamp"


def test_sittings_of_a_hot_user(spark):
    rng = random.Random(2)
    rows, minute = [], 0
    for i in range(900):
        minute += rng.choice([0, 1, 29, 30, 31, 600])
        rows.append((i, "hot" if i % 3 else f"u{i % 5}", rng.choice(["a", "b", None]), 3.0, START + timedelta(minutes=minute), START))
    expected = Counter()
    for user in {r[1] for r in rows}:
        sitting = []
        for row in [*(r for r in rows if r[1] == user), None]:
            if sitting and (row is None or row[4] - sitting[-1][4] > timedelta(minutes=30)):
                first, last = (sitting[i][4].replace(tzinfo=None) for i in (0, -1))
                expected[user, first, last, len(sitting), len({s[2] for s in sitting} - {None})] += 1
                sitting = []
            sitting.append(row)
    log = spark.createDataFrame(rows + rows[::9] + [(5000, "hot", "a", 1.0, None, START)], EVENTS)
    assert Counter(tuple(r) for r in rating_sessions(log).collect()) == expected


def test_features_know_only_what_had_arrived(spark):
    hour = lambda n: START + timedelta(hours=n)
    rows = [
        (1, "u", "m", 4.0, hour(1), hour(1)),
        (2, "u", "n", 2.0, hour(2), hour(9)),  # on its way for seven hours
        (3, "u", "m", 5.0, hour(3), hour(3)),
        (4, "v", "m", 1.0, None, hour(3)),  # event 3 arrives at the same moment
        (5, "u", "n", 3.0, hour(99), hour(10)),  # a clock that is ahead
        (6, "u", "n", 9.0, hour(1), hour(1)),
    ]
    found = {r.event_id: tuple(r)[4:] for r in rating_features(spark.createDataFrame(rows + rows[:2], EVENTS)).collect()}
    assert found == {
        1: (0, None, 0, None), 2: (1, 4.0, 0, None), 3: (1, 4.0, 1, 4.0), 4: (0, None, 1, 4.0), 5: (3, 11 / 3, 1, 2.0),
    }


def test_cube_tells_missing_values_from_totals(spark):
    may = date(2024, 5, 1)
    likes = [("a", ["War", "Drama"], may, "app"), ("b", ["War"], may, None), ("c", [], None, "")]
    found = {tuple(r) for r in likes_cube(spark.createDataFrame(likes, "user_id string, genres array<string>, month date, source string")).collect()}
    assert {r for r in found if r[3]} == {
        (None, may, "app", True, False, False, 1), (None, may, None, True, False, False, 1), (None, None, "", True, False, False, 1),
        (None, may, None, True, False, True, 2), (None, None, None, True, False, True, 1),
        (None, None, "app", True, True, False, 1), (None, None, None, True, True, False, 1), (None, None, "", True, True, False, 1),
        (None, None, None, True, True, True, 3),
    }
    assert {r for r in found if r[0] == "War" and r[5]} == {("War", may, None, False, False, True, 2), ("War", None, None, False, True, True, 2)}


@pytest.mark.parametrize("percent", [1, 7, 30])
def test_sets_liked_together(spark, percent):
    rng = random.Random(percent)
    tops = {f"u{i}": {f"{min(rng.randint(0, 9), rng.randint(0, 9))}" for _ in range(rng.randint(1, 5))} for i in range(200)}
    rows = [(u, m, 5.0) for u, movies in tops.items() for m in movies] + [("u1", "low", 1.0), ("none", "x", 0.0)]
    expected = Counter(s for movies in tops.values() for n in range(2, 6) for s in combinations(sorted(movies), n))
    found = liked_together(spark.createDataFrame(rows + rows[:50], "user_id string, movie_id string, rating double"), percent).collect()
    assert {tuple(r.movie_ids): r.users for r in found} == {s: n for s, n in expected.items() if 100 * n >= percent * len(tops)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_stay_within_their_error(spark, test_data, folder):
    path = f"{test_data}/{folder}"
    ratings = defaultdict(list)
    log = tables.rating_log(spark, path).where("movie_id is not null and rated_at is not null and rating between 0.5 and 5.0")
    for r in log.dropDuplicates(["event_id"]).select("movie_id", "rating", F.date_format("rated_at", "yyyy-MM").alias("month")).collect():
        ratings[r.movie_id, "month", f"{r.month}-01"].append(r.rating)
        ratings[r.movie_id, "year", f"{r.month[:4]}-01-01"].append(r.rating)
    found = {(r.movie_id, r.period, str(r.starts_on)): tuple(r)[3:] for r in tables.rating_quantiles(spark, path).collect()}
    assert found.keys() == ratings.keys()
    for key, (n, *quartiles) in found.items():
        own = ratings[key]
        assert n == len(own) and quartiles == sorted(quartiles) and set(quartiles) <= set(own)
        for q, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert sum(r < value for r in own) / n <= q + 0.02 and sum(r <= value for r in own) / n >= q - 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_audiences_stay_within_their_error(spark, test_data, folder):
    path = f"{test_data}/{folder}"
    genres = tables.dedupe_movies(spark, path).select("movie_id", F.explode(genres_of(F.col("movie_name"))).alias("genre"))
    audiences = defaultdict(set)
    for r in tables.eligible_ratings(spark, path).join(genres, "movie_id").select("user_id", "genre").distinct().collect():
        audiences[r.genre].add(r.user_id)
    found = {(r.genre_a, r.genre_b): (r.users_either, r.users_both) for r in tables.genre_audience_overlap(spark, path).collect()}
    assert found.keys() == set(combinations(sorted(audiences), 2))
    for (a, b), (either, both) in found.items():
        exact = len(audiences[a] | audiences[b])
        assert abs(either - exact) <= 0.03 * exact and abs(both - len(audiences[a] & audiences[b])) <= 0.03 * exact


def test_top_items_are_the_baskets(spark):
    rows = [("a", "1", 5.0), ("a", "2", 5.0), ("a", "3", 4.0)]
    assert {r.movie_id for r in top_items(spark.createDataFrame(rows, "user_id string, movie_id string, rating double")).collect()} == {"1", "2"}
