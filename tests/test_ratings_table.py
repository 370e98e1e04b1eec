from __future__ import annotations

import os

import pytest
from compare import differences

from cinetally.plans import expected_sql, tables
from cinetally.plans.ratings import store_ratings

LINES = [
    "userId,movieId,rating,timestamp", "u,m,4.0,1600000000", "u,m,4,1600000000", " u , m ,4.0, 1600000000 ", "u,m,4.0", "u,m,4.0,soon", "userId,movieId,rating",
    "u,m", "", "v,,-0.0,0", "v,,0.0,0", "v,x,NaN,123456789012", "v,x,NaN",
]


def test_each_rating_once_and_every_line_somewhere(spark, workdir):
    rows = [("a.csv", i, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    path = os.path.join(workdir, "table")
    for _ in range(2):  # a second run replaces the first
        stored = store_ratings(lines, path).selectExpr("user_id", "movie_id", "cast(rating as string)", "unix_seconds(rated_at)", "copies")
        assert {tuple(r) for r in stored.collect()} == {
            ("u", "m", "4.0", 1600000000, 3), ("u", "m", "4.0", None, 2), ("v", "", "0.0", 0, 2), ("v", "x", "NaN", None, 2),
        }
        rejected = spark.read.parquet(f"{path}/rejected").select("line_no", "status").collect()
        assert sorted(map(tuple, rejected)) == [(6, "bad_rating"), (7, "short"), (8, "short")]
    assert any(name.startswith("month=2020-09") for name in os.listdir(f"{path}/ratings"))


@pytest.mark.parametrize("folder", ["odd"])
def test_whole_table(spark, test_data, folder):
    path = f"{test_data}/{folder}"
    assert differences(tables.ratings_table(spark, path), path, expected_sql.RATINGS_TABLE_SQL) == ""
