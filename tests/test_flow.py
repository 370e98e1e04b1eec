"""The flow of favourites against a plain loop."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from cinetally.operators.flow import favourite_flow_rank
from cinetally.plans import tables


def plain_ranks(rows):
    best, moves, movies = {}, Counter(), set()
    for _, _, user, movie, rating in sorted(set(rows)):
        if user not in best or rating > best[user][0]:
            if user in best and best[user][1] != movie:
                moves[best[user][1], movie] += 1
            best[user] = rating, movie
            movies.add(movie)
    away = defaultdict(int)
    for (a, _), n in moves.items():
        away[a] += n
    ranks = dict.fromkeys(movies, 1 / len(movies)) if movies else {}
    for _ in range(250):
        kept = sum(r for m, r in ranks.items() if not away[m])
        following = dict.fromkeys(movies, (0.15 + 0.85 * kept) / len(movies))
        for (a, b), n in moves.items():
            following[b] += 0.85 * ranks[a] * n / away[a]
        ranks = following
    into = Counter()
    for (_, b), n in moves.items():
        into[b] += n
    return {m: (r, into[m], away[m]) for m, r in ranks.items()}


def check(found, rows):
    expected = plain_ranks(rows)
    assert {r.movie_id: (r.moves_in, r.moves_out) for r in found} == {m: e[1:] for m, e in expected.items()}
    assert all(r["rank"] == pytest.approx(expected[r.movie_id][0], rel=1e-8) for r in found)
    assert sum(r["rank"] for r in found) == pytest.approx(1 if rows else 0)


def test_a_small_log(spark):
    rows = [(1, 1, "a", "x", 3.0), (2, 2, "a", "y", 3.0), (3, 3, "a", "y", 4.0), (4, 4, "a", "x", 5.0), (5, 5, "b", "x", 1.0), (6, 6, "b", "z", 2.0),
            (7, 7, "b", "z", 5.0), (8, 8, "c", "w", 5.0), (8, 8, "c", "w", 5.0), (9, 9, "d", "z", 1.0), (9, 10, "d", "x", 2.0)]
    log = spark.createDataFrame(rows, "arrived_at long, event_id long, user_id string, movie_id string, rating double")
    check(favourite_flow_rank(log).collect(), rows)
    assert favourite_flow_rank(log.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log(spark, test_data, folder):
    path = os.path.join(test_data, folder)
    log = tables.rating_log(spark, path).where("movie_id is not null and rating > 0 and not isnan(rating)")
    rows = [tuple(r) for r in log.select("arrived_at", "event_id", "user_id", "movie_id", "rating").collect()]
    check(tables.favourite_flow_rank(spark, path).collect(), rows)
