"""Grouped reports checked against brute-force Python over odd, skewed inputs."""

from __future__ import annotations

import math
import random

from cinetally.operators import favourites, popularity

TITLE_CHARS = ["a", "b", "Z", " ", "(", ")", "é", " ", "日", "\U0001f3ac"]


def _random_titles(rng, n):
    titles = set()
    while len(titles) < n:
        titles.add("".join(rng.choice(TITLE_CHARS) for _ in range(rng.randint(1, 6))))
    return sorted(titles)


def _code_point_sorted(items):
    return sorted(items, key=lambda s: [ord(c) for c in s])


def test_like_groups_keep_code_point_order_across_partitions(spark):
    rng = random.Random(7)
    titles = _random_titles(rng, 400)
    # Most titles share like count 1, as in a long-tailed catalogue.
    counts = [(t, 1 if rng.random() < 0.8 else rng.randint(2, 5)) for t in titles]
    df = spark.createDataFrame(counts, "title string, like_count bigint").repartition(7)
    got = {r.like_count: (r.titles, r.n_titles) for r in popularity.titles_by_like_count_array(df).collect()}
    want = {}
    for title, count in counts:
        want.setdefault(count, []).append(title)
    assert got == {c: (_code_point_sorted(ts), len(ts)) for c, ts in want.items()}
    joined = {r.like_count: r.titles for r in popularity.titles_by_like_count(df).collect()}
    assert joined == {c: " ".join(_code_point_sorted(ts)) for c, ts in want.items()}


def test_like_groups_with_repeated_titles(spark):
    rng = random.Random(11)
    titles = _random_titles(rng, 60)
    # One hot title repeated on a third of the rows.
    rows = [(titles[0], 1)] * 200 + [(rng.choice(titles), rng.randint(1, 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "title string, like_count bigint").repartition(5)
    got = {r.like_count: r.titles for r in popularity.titles_by_count_with_repeats(df).collect()}
    want = {}
    for title, count in rows:
        want.setdefault(count, []).append(title)
    assert got == {c: " ".join(_code_point_sorted(ts)) for c, ts in want.items()}


def _brute_top(rows):
    best = {}
    for user, item, score in rows:
        if item is None or score is None or math.isnan(score) or not score > 4.9e-324:
            continue
        best.setdefault(user, {})
        best[user][item] = max(best[user].get(item, -math.inf), score)
    out = {}
    for user, items in best.items():
        top = max(items.values())
        tied = _code_point_sorted([i for i, s in items.items() if s == top])
        out[user] = (top, tied)
    return out


def test_ties_and_top_rating_match_brute_force(spark):
    rng = random.Random(3)
    scores = [0.0, -1.0, 1.0, 2.5, 5.0, 5.0, math.inf, -math.inf, math.nan, None, 5e-324]
    items = [None, "m1", "m10", "m2", "M2", "mé"]
    # User "7" holds a third of the rows.
    rows = [("7", rng.choice(items), rng.choice(scores)) for _ in range(300)]
    rows += [(f"u{rng.randint(0, 40)}", rng.choice(items), rng.choice(scores)) for _ in range(600)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating double").repartition(6)
    want = _brute_top(rows)
    with_rating = {r.user_id: (r.movie_id, r.top_rating, r.tied_movies)
                   for r in favourites.favourite_with_rating(df).collect()}
    assert with_rating == {u: (t[0], top, len(t)) for u, (top, t) in want.items()}
    tied = {r.user_id: (r.top_rating, r.movie_ids) for r in favourites.tied_top_movies(df).collect()}
    assert tied == {u: (top, t) for u, (top, t) in want.items() if len(t) >= 2}
    fav = {r.user_id: r.movie_id for r in favourites.favourite_per_user(df).collect()}
    assert fav == {u: t[0] for u, (_, t) in want.items()}
