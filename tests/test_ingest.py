"""Ingest rules, one case per edge line."""

from __future__ import annotations

import math

import pytest
from line_files import lines_df
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinetally.sources import ingest

# Made-up rating lines for this test, deliberately malformed; each is not first in its file.
RATING_EDGES = [
    ("1,2,3.5", "ok", "short"),
    ("1,2,3.5,", "ok", "short"),
    ("1,2,3.5, ", "ok", "short"),
    (" 1 ,\t2 , 3.5 ,9,extra", "ok", "ok"),
    ("1,2", "short", "short"),
    ("1,2,,", "short", "short"),
    ("", "short", "short"),
    ("1,2, ", "fail", "short"),
    ("1,2,,9", "fail", "bad_rating"),
    ("1,2,abc,9", "fail", "bad_rating"),
    ("1,2,inf,9", "fail", "bad_rating"),
    ("1,2,nan,9", "fail", "bad_rating"),
    ("1,2,NaN,9", "ok", "ok"),
    ("1,2,Infinity,9", "ok", "ok"),
    ("1,2,4.5f,9", "ok", "ok"),
    (",,4.0,9", "ok", "ok"),
    ("userId,movieId,rating,timestamp", "fail", "bad_rating"),
]


@pytest.mark.parametrize("line, strict, lenient", RATING_EDGES)
def test_rating_line_edges(spark, line, strict, lenient):
    lines = lines_df(spark, ["userId,movieId,rating,timestamp", line])
    got = ingest.ingest_ratings_lenient(lines).where("line_no = 1").first()
    assert got.status == lenient
    strict_rows = ingest.ingest_ratings_strict(lines)
    if strict == "fail":
        with pytest.raises(PySparkException):
            strict_rows.count()
        with pytest.raises(PySparkException):
            strict_rows.collect()
    else:
        assert strict_rows.count() == (1 if strict == "ok" else 0)


def test_lenient_fields_and_header(spark):
    lines = lines_df(spark, ["userId,movieId,rating,timestamp", " 1 ,\t2 , 3.5 ,9,extra", "1,2,NaN,9"])
    rows = {r.line_no: r for r in ingest.ingest_ratings_lenient(lines).collect()}
    assert rows[0].status == "header" and rows[0].user_id is None
    assert (rows[1].user_id, rows[1].movie_id, rows[1].rating) == ("1", "2", 3.5)
    assert math.isnan(rows[2].rating)


def test_first_line_rules(spark):
    headerless = lines_df(spark, ["1,2,5.0,9", "1,3,4.0,9"])
    assert ingest.ingest_ratings_strict(headerless).count() == 1
    lenient = ingest.accepted(ingest.ingest_ratings_lenient(headerless))
    assert lenient.count() == 2
    blank_first = lines_df(spark, ["", "userId,movieId,rating,timestamp", "1,2,5.0,9"])
    statuses = [r.status for r in ingest.ingest_ratings_lenient(blank_first).orderBy("line_no").collect()]
    assert statuses == ["short", "bad_rating", "ok"]
    with pytest.raises(PySparkException):
        ingest.ingest_ratings_strict(blank_first).count()


def test_header_is_per_file(spark):
    two_files = lines_df(spark, ["userId,movieId,rating,timestamp", "1,2,5.0,9"], "a.csv").unionByName(
        lines_df(spark, ["UserID,MovieID,Rating,Timestamp", "1,3,4.0,9"], "b.csv")
    )
    assert ingest.ingest_ratings_lenient(two_files).where("status = 'header'").count() == 2
    assert ingest.ingest_ratings_strict(two_files).count() == 2


@pytest.mark.parametrize(
    "line, status, movie_id, movie_name",
    [
        ("5", "short", None, None),
        ("5,", "ok", "5", ""),
        (' 3,"Harbour, The (2001)",Drama ', "ok", "3", '"Harbour, The (2001)",Drama'),
        ("7\tTab Name (1990)", "short", None, None),
        ("", "short", None, None),
    ],
)
def test_movie_lines(spark, line, status, movie_id, movie_name):
    row = ingest.ingest_movies(lines_df(spark, ["movieId,title,genres", line])).where("line_no = 1").first()
    assert (row.status, row.movie_id, row.movie_name) == (status, movie_id, movie_name)


def test_movie_header_only_on_line_zero(spark):
    rows = ingest.ingest_movies(lines_df(spark, ["1,A (1990),Drama", "movieId,title,genres"])).collect()
    assert sorted(r.status for r in rows) == ["ok", "ok"]


@pytest.mark.parametrize(
    "line, status, user_id, movie_id",
    [
        ("1\t", "short", None, None),
        ("\t5", "ok", "", "5"),
        ("1\t5\tx", "ok", "1", "5"),
        ("1\t\t5", "ok", "1", ""),
        (" 1 \t 05 \r", "ok", "1", "05"),
        ("", "short", None, None),
    ],
)
def test_favourite_lines(spark, line, status, user_id, movie_id):
    row = ingest.ingest_favourites(lines_df(spark, [line])).first()
    assert (row.status, row.user_id, row.movie_id) == (status, user_id, movie_id)


@pytest.mark.parametrize(
    "line, status, user_id, name",
    [
        ("1\tA\tB (1999)", "long", None, None),
        ("\tA (1999)", "short", None, None),
        (" 1\tA (1999),Drama\r", "ok", "1", "A (1999),Drama"),
        ("1", "short", None, None),
    ],
)
def test_named_favourite_lines(spark, line, status, user_id, name):
    row = ingest.ingest_named_favourites(lines_df(spark, [line])).first()
    assert (row.status, row.user_id, row.movie_name) == (status, user_id, name)


@pytest.mark.parametrize(
    "line, status, count",
    [
        ("A (1999)\t+7", "ok", 7),
        ("A (1999)\t007", "ok", 7),
        ("A (1999)\t-3", "ok", -3),
        ("A (1999)\t0", "ok", 0),
        ("A (1999)\t٣", "ok", 3),
        ("A (1999)\t7.0", "bad_count", None),
        ("A (1999)\t2147483648", "bad_count", None),
        ("A (1999)\t1,000", "bad_count", None),
        ("A (1999)\tabc", "bad_count", None),
        ("A (1999)\t", "short", None),
        ("A (1999)\t7\tx", "long", None),
    ],
)
def test_like_count_lines(spark, line, status, count):
    row = ingest.ingest_like_counts(lines_df(spark, [line])).first()
    assert (row.status, row.like_count) == (status, count)
    assert (row.title == "A (1999)") == (status == "ok")


def test_statuses_account_for_every_line(spark, test_data):
    lines = spark.read.parquet(f"{test_data}/sf0.01/rating_lines.parquet")
    ingested = ingest.ingest_ratings_lenient(lines)
    counts = {r.status: r["count"] for r in ingested.groupBy("status").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert set(counts) <= {"header", "short", "bad_rating", "ok"}
    ok = ingested.where(F.col("status") == "ok")
    assert ok.where(F.col("user_id").isNull() | F.col("movie_id").isNull()).count() == 0
