"""Operator edge cases: exact ids, repeated catalogue ids, ratings that cannot win, sort order."""

from __future__ import annotations

import math
import os

from line_files import read_text_folder

from cinetally.operators import catalogue, favourites, popularity
from cinetally.sources import sinks

RATINGS = "user_id string, movie_id string, rating double"


def test_user_whose_ratings_cannot_win_has_no_favourite(spark):
    # Made-up ratings: user 1 only has ratings that can never win.
    rows = [("1", "a", 0.0), ("1", "b", -1.0), ("1", "c", math.nan), ("1", "d", 4.9e-324), ("2", "a", 1.0)]
    df = spark.createDataFrame(rows, RATINGS)
    assert [tuple(r) for r in favourites.favourite_per_user(df).collect()] == [("2", "a")]
    assert [tuple(r) for r in favourites.users_without_favourite(df).collect()] == [("1", 4)]


def test_movie_ids_match_as_exact_text(spark):
    favs = spark.createDataFrame([("u", "01")], "user_id string, movie_id string")
    movies = spark.createDataFrame([("1", "A (1990),Drama")], "movie_id string, movie_name string")
    assert catalogue.join_movie_names(favs, movies).count() == 0
    unmatched = {(r.movie_id, r.missing_side) for r in catalogue.unmatched_movie_keys(favs, movies).collect()}
    assert unmatched == {("01", "catalogue"), ("1", "favourites")}


def test_repeated_catalogue_id_keeps_one_name(spark):
    favs = spark.createDataFrame([("u1", "5"), ("u2", "5")], "user_id string, movie_id string")
    movies = spark.createDataFrame(
        [("5", "A (1990)"), ("5", "B (1991)")], "movie_id string, movie_name string"
    )
    joined = sorted((r.user_id, r.movie_name) for r in catalogue.join_movie_names(favs, movies).collect())
    assert joined == [("u1", "B (1991)"), ("u2", "B (1991)")]


def test_the_same_user_and_name_twice_counts_twice(spark):
    named = spark.createDataFrame(
        [("u1", "A (1999),Drama"), ("u1", "A (1999),Drama")], "user_id string, movie_name string"
    )
    counts = popularity.like_count_per_title(popularity.extract_title(named)).collect()
    assert [(r.title, r.like_count) for r in counts] == [("A (1999)", 2)]


def test_outputs_sort_counts_as_numbers_and_ids_as_text(spark, workdir):
    counts = spark.createDataFrame([(10, "x"), (2, "y")], "like_count bigint, titles string")
    by_count = os.path.join(workdir, "groups")
    sinks.write_tsv(counts, by_count, "like_count", "titles", ["like_count"])
    assert read_text_folder(by_count) == ["2\ty", "10\tx"]
    users = spark.createDataFrame([("2", "m"), ("10", "n")], "user_id string, movie_id string")
    by_user = os.path.join(workdir, "favourites")
    sinks.write_tsv(users, by_user, "user_id", "movie_id", ["user_id"])
    assert read_text_folder(by_user) == ["10\tn", "2\tm"]


def test_like_count_peak_is_the_first_time_the_top_count_is_reached(spark):
    # Made-up history: title A reaches 2 twice, B only falls.
    history = spark.createDataFrame(
        [("A", 1, 1), ("A", 2, 2), ("A", 3, 1), ("A", 4, 2), ("B", 1, 3), ("B", 5, 2)],
        "title string, t bigint, like_count bigint",
    )
    peaks = {tuple(r) for r in popularity.like_count_peaks(history.repartition(3), ["t"]).collect()}
    assert peaks == {("A", 2, 2), ("B", 3, 1)}
