"""Reports and recommendations on small hand-made tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from cinetally.operators.catalogue import merge_listings
from cinetally.operators.reports import favourite_genres, latest_ratings, monthly_chart, movie_rating_report, stale_favourites

LOG = "event_id long, user_id string, movie_id string, rating double, rated_at timestamp, arrived_at timestamp"


def at(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_latest_ratings(spark):
    log = [
        (1, "a", "x", 3.0, at(1), at(1)),
        (2, "a", "x", 5.0, at(3), at(3)),
        (3, "a", "x", 1.0, at(2), at(9)),  # given earlier, arrived late
        (2, "a", "x", 5.0, at(3), at(3)),  # sent again
        (4, "a", "y", 2.0, None, at(4)),
        (5, "a", "y", 4.0, at(4), at(5)),  # the same moment, a greater event
        (6, "b", "x", None, at(9), at(9)),
        (7, "b", None, 4.0, at(9), at(9)),
    ]
    found = latest_ratings(spark.createDataFrame(log, LOG)).select("user_id", "movie_id", "rating", "event_id")
    assert rows(found) == [("a", "x", 5.0, 2), ("a", "y", 4.0, 5)]


def test_movie_rating_report(spark):
    catalogue = spark.createDataFrame([("x", "X (1990)"), ("y", "Y (1991)"), ("z", "Z (1992)")], "movie_id string, movie_name string")
    latest = spark.createDataFrame([("a", "x", 4.0), ("b", "x", 5.0), ("c", "x", 10.0), ("a", "y", -1.0), ("a", "w", 3.0)], "user_id string, movie_id string, rating double")
    favourites = spark.createDataFrame([("a", "x"), ("c", "x"), ("d", "z"), ("e", "w")], "user_id string, movie_id string")
    found = movie_rating_report(catalogue, latest, favourites)
    assert rows(found) == [("x", "X (1990)", 2, 4.5, 2), ("y", "Y (1991)", 0, None, 0), ("z", "Z (1992)", 0, None, 1)]


def test_favourite_genres(spark):
    named = [("a", "1", "One, The (1990),Drama|War"), ("b", "2", "Two (1991),Drama|Drama"), ("c", "2", "Two (1991),Drama|Drama"),
             ("d", "3", "No genre"), ("e", "0", "Zero (1992),War|"), ("f", "4", "Four (1993),")]
    found = favourite_genres(spark.createDataFrame(named, "user_id string, movie_id string, movie_name string"))
    assert rows(found) == [("Drama", 3, "2", "Two (1991),Drama|Drama"), ("War", 2, "0", "Zero (1992),War|")]


def test_monthly_chart(spark):
    january, february, april = date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)
    likes = [(january, "A", 5), (january, "B", 5), (january, "C", 1), (february, "C", 9), (february, "B", 2), (february, "D", 2), (april, "C", 1)]
    found = monthly_chart(spark.createDataFrame(likes, "month date, title string, like_count long"), 2)
    assert rows(found) == sorted(
        [(january, 1, "A", 5, None), (january, 2, "B", 5, None), (february, 1, "C", 9, 3), (february, 2, "B", 2, 2), (april, 1, "C", 1, None)], key=str
    )


def test_stale_favourites(spark):
    fresh = spark.createDataFrame([("same", "1"), ("moved", "1"), ("new", "1"), ("twice", "1")], "user_id string, movie_id string")
    stored = spark.createDataFrame([("same", "1"), ("same", "1"), ("moved", "2"), ("gone", "3"), ("twice", "2"), ("twice", "1")], "user_id string, movie_id string")
    assert rows(stale_favourites(fresh, stored)) == [
        ("gone", None, ["3"], "orphaned"), ("moved", "1", ["2"], "changed"), ("new", "1", [], "missing"), ("twice", "1", ["1", "2"], "changed"),
    ]


def test_merged_catalogue_names(spark):
    listings = [
        ("movies.csv", 2, "1", "One"), ("movies.csv", 9, "1", "One again"), ("updates/2020.csv", 1, "1", "Uno"), ("updates/2021.csv", 5, "1", ""),
        ("movies.csv", 3, "2", ""), ("updates/2020.csv", 2, "2", "Two"), ("movies.csv", 4, "3", ""),
    ]
    found = merge_listings(spark.createDataFrame(listings, "file_name string, line_no long, movie_id string, movie_name string"))
    assert rows(found) == [("1", "Uno", "One"), ("2", "Two", "Two"), ("3", "", "")]


def plain_recommendations(log, catalogue, k):
    best = defaultdict(dict)
    for user, movie, rating in log:
        if movie is not None and rating and rating > 0:
            best[user][movie] = max(rating, best[user].get(movie, 0))
    top = {u: {m for m, r in ms.items() if r == max(ms.values())} for u, ms in best.items()}
    rated = {(u, m) for u, m, _ in log}
    found = set()
    for user, mine in top.items():
        scores = Counter()
        for other in top.values():
            for movie in other & set(catalogue):
                if (user, movie) not in rated:
                    scores[movie] += len(mine & other)
        order = sorted((-n, m) for m, n in scores.items() if n)[:k]
        found |= {(user, i + 1, m, catalogue[m], -n) for i, (n, m) in enumerate(order)}
    return found
