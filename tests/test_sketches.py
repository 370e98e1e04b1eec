"""Estimates against exact counts, within the stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinetally.operators import sketches
from cinetally.plans import tables


@pytest.fixture(scope="module")
def exact(spark, test_data):
    folder = f"{test_data}/sf0.01"
    counts = {r.title: r.like_count for r in tables.like_count_per_title(spark, folder).collect()}
    return folder, counts, sum(counts.values())


def test_like_count_estimates(spark, exact):
    folder, counts, n = exact
    estimates = {r.title: r.like_count_estimate for r in tables.approx_like_count_per_title(spark, folder).collect()}
    assert set(estimates) == set(counts)
    errors = [estimates[t] - counts[t] for t in counts]
    assert min(errors) >= 0
    assert max(errors) <= 0.01 * n
    close = sum(1 for e in errors if e <= max(1, 0.001 * n))
    assert close >= 0.99 * len(errors)


def test_heavy_hitters(spark, exact):
    folder, counts, n = exact
    phi = tables.HEAVY_SHARE
    found = {r.title: r.like_count_estimate for r in tables.approx_top_titles(spark, folder).collect()}
    for title, count in counts.items():
        if count >= phi * n:
            assert title in found
        if count < phi * n / 2:
            assert title not in found
    for title, estimate in found.items():
        assert abs(estimate - counts[title]) <= phi * n / 2


def test_heavy_hitters_on_a_skewed_key(spark):
    # One key holds a third of all rows; the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 3000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "title string")
    found = {r.title: r.estimate for r in sketches.heavy_hitters(df, "title", 0.01).collect()}
    assert set(found) == {"hot"}
    assert found["hot"] >= 3000


def test_distinct_estimates(spark, test_data, exact):
    folder, counts, _ = exact
    titles = tables.approx_distinct_titles(spark, folder).first().titles
    assert abs(titles - len(counts)) <= 0.02 * len(counts)
    users = tables.approx_favourite_user_count(spark, folder).first().users
    exact_users = tables.favourite_per_user(spark, folder).count()
    assert abs(users - exact_users) <= 0.02 * exact_users


def test_sketch_memory_is_bounded_by_parameters(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    cells = sketches.count_min_sketch(df, "key", depth=3, width=64)
    assert cells.count() <= 3 * 64
    assert cells.agg(F.sum("n")).first()[0] == 3 * 20000
