"""The small golden pipeline, run through text files and the path-based jobs."""

from __future__ import annotations

import os

import pytest
from line_files import read_text_folder, write_files
from pyspark.errors import PySparkException

from cinetally.plans import jobs

# Made-up ratings and catalogue for this test.
RATINGS = """userId,movieId,rating,timestamp
1,1,4.0,1000
1,2,5.0,1001
2,2,4.5,1002
2,3,3.0,1003
3,3,5.0,1004
4,4,2.5,1005
5,5,3.5,1006
6,99,5.0,1007
7,1,0.0,1008
8,9,4.0,1009
8,10,4.0,1010
9,6,1.0,1011
"""

MOVIES = """movieId,title,genres
1,Unpicked (1990),Drama
2,Red Kite (1995),Adventure|Comedy
3,"Harbour, The (2001)",Drama
4,No Year,Horror
5,Quiet (2015),(no genres listed)
6,Red Kite (1995),Documentary
9,Nine (2009),Musical
10,Ten (Dix) (2002),Drama
"""

FAVOURITES = ["1\t2", "2\t2", "3\t3", "4\t4", "5\t5", "6\t99", "8\t10", "9\t6"]

NAMED = [
    "8\tTen (Dix) (2002),Drama",
    "1\tRed Kite (1995),Adventure|Comedy",
    "2\tRed Kite (1995),Adventure|Comedy",
    '3\t"Harbour, The (2001)",Drama',
    "4\tNo Year,Horror",
    "5\tQuiet (2015),(no genres listed)",
    "9\tRed Kite (1995),Documentary",
]

LIKE_COUNTS = [
    '"Harbour, The (2001)\t1',
    "Quiet (2015),(no genres listed)\t1",
    "Red Kite (1995)\t3",
    "Ten (Dix) (2002)\t1",
]

LIKE_GROUPS = [
    '1\t"Harbour, The (2001) Quiet (2015),(no genres listed) Ten (Dix) (2002)',
    "3\tRed Kite (1995)",
]

COUNTERS = {
    ("RatingsMapper", "HeaderSkipped"): 1,
    ("RatingsMapper", "ValidLines"): 12,
    ("MaxRatingReducer", "OutputRecords"): 8,
    ("MaxRatingReducer", "NoMaxFound"): 1,
    ("MoviesMapper", "HeaderSkipped"): 1,
    ("MoviesMapper", "ValidLines"): 8,
    ("UserMaxMovieMapper", "ValidLines"): 8,
    ("JoinReducer", "OutputRecords"): 7,
    ("JoinReducer", "NoJoin"): 3,
}


@pytest.fixture
def inputs(workdir):
    write_files(os.path.join(workdir, "ratings"), {"ratings.csv": RATINGS})
    write_files(os.path.join(workdir, "movies"), {"movies.csv": MOVIES})
    return workdir


def _expect_counters(got: dict, groups: set[str]):
    for (group, name), value in got.items():
        assert value == COUNTERS.get((group, name), 0), (group, name)
    assert {g for g, _ in got} == groups


def test_strict_and_lenient_favourites(spark, inputs):
    out = os.path.join(inputs, "strict")
    jobs.highest_rated_strict(spark, os.path.join(inputs, "ratings"), out)
    assert read_text_folder(out) == FAVOURITES
    with pytest.raises(PySparkException):
        jobs.highest_rated_strict(spark, os.path.join(inputs, "ratings"), out)
    lenient = jobs.highest_rated_lenient(spark, os.path.join(inputs, "ratings"), os.path.join(inputs, "lenient"))
    assert read_text_folder(os.path.join(inputs, "lenient")) == FAVOURITES
    assert len(lenient.counter_values) == 8
    _expect_counters(lenient.counter_values, {"RatingsMapper", "MaxRatingReducer"})
    again = jobs.highest_rated_lenient(spark, os.path.join(inputs, "ratings"), os.path.join(inputs, "lenient"))
    assert again.table.count() == 8
    assert read_text_folder(os.path.join(inputs, "lenient")) == FAVOURITES


def test_strict_failure_writes_nothing(spark, workdir):
    # Made-up export with an unparsable rating.
    write_files(os.path.join(workdir, "bad"), {"r.csv": "userId,movieId,rating\n1,2,4.0\n1,3,n/a\n"})
    out = os.path.join(workdir, "out")
    with pytest.raises(PySparkException):
        jobs.highest_rated_strict(spark, os.path.join(workdir, "bad"), out)
    assert not os.path.exists(out)


def test_name_join_and_like_counts(spark, inputs):
    write_files(os.path.join(inputs, "favourites"), {"part-r-00000": "\n".join(FAVOURITES) + "\n"})
    named_out = os.path.join(inputs, "named")
    names = jobs.highest_rated_names(
        spark, os.path.join(inputs, "favourites"), os.path.join(inputs, "movies"), named_out
    )
    assert read_text_folder(named_out) == NAMED
    _expect_counters(names.counter_values, {"MoviesMapper", "UserMaxMovieMapper", "JoinReducer"})
    counts_out, groups_out = os.path.join(inputs, "counts"), os.path.join(inputs, "groups")
    result = jobs.like_count_groups(spark, named_out, counts_out, groups_out)
    assert read_text_folder(counts_out) == LIKE_COUNTS
    assert read_text_folder(groups_out) == LIKE_GROUPS
    assert sorted(tuple(r) for r in result.table.collect()) == [
        (1, '"Harbour, The (2001) Quiet (2015),(no genres listed) Ten (Dix) (2002)'),
        (3, "Red Kite (1995)"),
    ]


def test_end_to_end_equals_the_chain_of_jobs(spark, inputs):
    counts_out, groups_out = os.path.join(inputs, "e2e-counts"), os.path.join(inputs, "e2e-groups")
    result = jobs.favourites_end_to_end(
        spark, os.path.join(inputs, "ratings"), os.path.join(inputs, "movies"), counts_out, groups_out
    )
    assert read_text_folder(groups_out) == LIKE_GROUPS
    assert read_text_folder(counts_out) == LIKE_COUNTS
    assert len(result.counter_values) == 15
    _expect_counters(
        result.counter_values,
        {"RatingsMapper", "MaxRatingReducer", "MoviesMapper", "UserMaxMovieMapper", "JoinReducer"},
    )


def test_paths_are_checked(spark, inputs):
    with pytest.raises(ValueError):
        jobs.highest_rated_lenient(spark, os.path.join(inputs, "ratings"), "")
    with pytest.raises(ValueError):
        jobs.highest_rated_lenient(spark, os.path.join(inputs, "ratings"), inputs)
    with pytest.raises(PySparkException):
        jobs.highest_rated_lenient(spark, os.path.join(inputs, "missing"), os.path.join(inputs, "o"))
