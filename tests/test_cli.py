"""The command line, run over the small golden inputs."""

from __future__ import annotations

import os

from line_files import read_text_folder, write_files
from test_golden import LIKE_COUNTS, LIKE_GROUPS, MOVIES, RATINGS

from cinetally.cli import main

# Made-up legacy export: user, movie, rating; the second rating cannot be parsed.
BAD_LEGACY = "userId,movieId,rating\n1,1,4.0\n2,2,high\n"


def test_end_to_end_command_writes_both_tables_and_prints_counters(spark, workdir, capsys):
    ratings = write_files(os.path.join(workdir, "ratings"), {"ratings.csv": RATINGS})
    movies = write_files(os.path.join(workdir, "movies"), {"movies.csv": MOVIES})
    counts_out = os.path.join(workdir, "counts")
    groups_out = os.path.join(workdir, "groups")
    code = main(["favourites-end-to-end", ratings, movies, counts_out, groups_out])
    assert code == 0
    assert read_text_folder(counts_out) == LIKE_COUNTS
    assert read_text_folder(groups_out) == LIKE_GROUPS
    printed = capsys.readouterr().out.splitlines()
    assert "RatingsMapper.ValidLines=12" in printed
    assert "JoinReducer.NoJoin=3" in printed


def test_strict_command_fails_on_a_bad_rating_and_writes_nothing(spark, workdir, capsys):
    legacy = write_files(os.path.join(workdir, "legacy"), {"part.csv": BAD_LEGACY})
    out = os.path.join(workdir, "out")
    assert main(["highest-rated-strict", legacy, out]) == 1
    assert "highest-rated-strict failed" in capsys.readouterr().err
    assert not os.path.exists(out)


def test_command_refuses_an_output_inside_its_input(spark, workdir):
    ratings = write_files(os.path.join(workdir, "ratings"), {"ratings.csv": RATINGS})
    assert main(["highest-rated-lenient", ratings, ratings]) == 1
