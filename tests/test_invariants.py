"""Invariants on seeded random ratings and on the shipped tables.

Results must not depend on row order or partition count, favourites and users without one
must together cover every user, and like counts must add up to the rows they count.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinetally.operators import favourites, popularity, quality
from cinetally.plans import tables
from cinetally.sources import ingest
from cinetally.sources.lines import read_line_table

# Odd ratings on purpose: ties, NaN, infinities, zero, negatives, the smallest doubles.
ODD_RATINGS = [5.0, 5.0, 4.5, 0.0, -1.0, math.nan, math.inf, -math.inf, 5e-324, 1e-300, None]


def _random_ratings(seed: int, rows: int = 3000):
    rng = random.Random(seed)
    data = []
    for _ in range(rows):
        # One account holds about a third of all rows.
        user = "hot" if rng.random() < 0.33 else f"u{rng.randint(0, 150)}"
        movie = rng.choice(["1", "01", "10", "2", "", "x", None]) if rng.random() < 0.1 else str(rng.randint(1, 40))
        rating = rng.choice(ODD_RATINGS) if rng.random() < 0.3 else float(rng.randint(1, 10)) / 2
        data.append((user, movie, rating))
    return data


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_favourites_do_not_depend_on_order_or_partitions(spark, seed):
    data = _random_ratings(seed)
    schema = "user_id string, movie_id string, rating double"
    base = spark.createDataFrame(data, schema)
    shuffled = list(data)
    random.Random(seed + 100).shuffle(shuffled)
    reordered = spark.createDataFrame(shuffled, schema)
    want = _rows(favourites.favourite_per_user(base.coalesce(1)))
    for parts in (1, 3, 17):
        assert _rows(favourites.favourite_per_user(reordered.repartition(parts))) == want
        assert _rows(favourites.tied_top_movies(reordered.repartition(parts))) == _rows(
            favourites.tied_top_movies(base.coalesce(1))
        )


@pytest.mark.parametrize("seed", [4, 5])
def test_favourites_and_users_without_one_cover_every_user(spark, seed):
    df = spark.createDataFrame(_random_ratings(seed), "user_id string, movie_id string, rating double")
    with_favourite = {r.user_id for r in favourites.favourite_per_user(df).collect()}
    without = {r.user_id for r in favourites.users_without_favourite(df).collect()}
    everyone = {r.user_id for r in df.select("user_id").distinct().collect()}
    assert with_favourite.isdisjoint(without)
    assert with_favourite | without == everyone


def test_lenient_favourites_cover_every_valid_user(spark, test_data):
    folder = os.path.join(test_data, "sf0.01")
    ok = ingest.accepted(ingest.ingest_ratings_lenient(read_line_table(spark, f"{folder}/rating_lines.parquet")))
    valid_users = ok.select("user_id").distinct().count()
    favourites_count = tables.highest_rated_lenient(spark, folder).count()
    without = tables.users_without_favourite(spark, folder).count()
    assert favourites_count + without == valid_users


def test_like_counts_add_up_to_the_titled_rows(spark, test_data):
    folder = os.path.join(test_data, "sf0.01")
    titled = tables.extract_title(spark, folder)
    counts = tables.like_count_per_title(spark, folder)
    assert counts.agg(F.sum("like_count")).first()[0] == titled.count()
    groups = popularity.titles_by_like_count_array(counts)
    assert groups.agg(F.sum("n_titles")).first()[0] == counts.count()


def test_copied_rows_match_brute_force(spark):
    rng = random.Random(9)
    # Made-up log rows: NaN and null values, a resent row, and an id reused with another rating.
    base = [(1, "u1", "m1", 4.0), (2, "u2", None, math.nan), (3, None, "m3", None), (4, "u4", "m4", 1.5)]
    rows = base + [base[1]] * 3 + [base[2]] * 2 + [(4, "u4", "m4", 2.5)] + [base[0]] * 500
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, movie_id string, rating double")

    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    want = {k: n for k, n in Counter(key(r) for r in rows).items() if n > 1}
    got = {key(tuple(r)[:-1]): r.copies for r in quality.copied_rows(df.repartition(5)).collect()}
    assert got == want


def _python_changes(data):
    """Running favourite per user, row by row in (time, tie-break) order."""
    best, changes = {}, []
    eligible = [r for r in data if r[2] is not None and r[3] is not None and not math.isnan(r[3]) and r[3] > 5e-324]
    for user, time, movie, rating in sorted(eligible, key=lambda r: (r[0], r[1], r[2], r[3])):
        before = best.get(user)
        candidate = (-rating, movie)
        after = candidate if before is None or candidate < before else before
        best[user] = after
        if before is None or before[1] != after[1]:
            changes.append((user, time, before[1] if before else None, after[1]))
    return sorted(changes, key=lambda r: (r[0], r[1], r[2] or "", r[3]))


@pytest.mark.parametrize("partitions", [1, 7, 23])
def test_favourite_changes_match_a_row_by_row_scan(spark, partitions):
    rng = random.Random(partitions)
    data = [(u, rng.randint(0, 400), m, r) for (u, m, r) in _random_ratings(partitions, rows=2500)]
    df = spark.createDataFrame(data, "user_id string, t bigint, movie_id string, rating double")
    got = favourites.favourite_changes(df, ["t"], partitions=partitions)
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1], r[2] or "", r[3]))
    assert rows == _python_changes(data)
    last = {}
    for user, _, _, movie in rows:
        last[user] = movie
    assert last == {r.user_id: r.movie_id for r in favourites.favourite_per_user(df).collect()}
