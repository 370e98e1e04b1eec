"""Range-chunked running aggregates checked against a row-by-row scan."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cinetally.operators import histories
from cinetally.operators.running import running_aggregate
from cinetally.plans import tables


def _rows(seed: int, n: int = 2000, null_keys: float = 0.0):
    rng = random.Random(seed)
    rows = []
    for position in range(n):
        # About a third of the rows belong to one key, so it spans many range partitions.
        key = "hot" if rng.random() < 0.35 else f"k{rng.randint(0, 60)}"
        if rng.random() < null_keys:
            key = None
        value = None if rng.random() < 0.05 else rng.randint(-5, 5)
        rows.append((key, position, value))
    rng.shuffle(rows)
    return rows


def _scan(rows, combine, start):
    running, out = {}, {}
    for key, position, value in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        before = running.get(key, start)
        after = before if value is None else (value if before is None else combine(before, value))
        running[key] = after
        out[(key, position)] = (before, after)
    return out


@pytest.mark.parametrize("partitions", [1, 5, 13])
@pytest.mark.parametrize("how", ["sum", "min"])
def test_running_aggregate_matches_a_scan(spark, how, partitions):
    rows = _rows(partitions)
    df = spark.createDataFrame(rows, "key string, position bigint, value bigint")
    got = {
        (r.key, r.position): (r.before, r.after)
        for r in running_aggregate(df, "key", ["position"], "value", how, partitions).collect()
    }
    if how == "sum":
        want = _scan(rows, lambda a, b: a + b, 0)
    else:
        want = _scan(rows, min, None)
    assert got == want


def test_null_keys_are_one_key_across_chunks(spark):
    rows = _rows(3, null_keys=0.2)
    df = spark.createDataFrame(rows, "key string, position bigint, value bigint")
    got = {
        (r.key, r.position): (r.before, r.after)
        for r in running_aggregate(df, "key", ["position"], "value", "sum", 11).collect()
    }
    assert got == _scan(rows, lambda a, b: a + b, 0)


def test_like_count_history_ends_at_the_like_counts(spark, test_data):
    folder = os.path.join(test_data, "sf0.01")
    history = tables.like_count_changes_from_log(spark, folder)
    last = history.groupBy("title").agg(
        F.max_by("like_count", F.struct("arrived_at", "event_id")).alias("like_count")
    )
    final = {r.title: r.like_count for r in last.collect() if r.like_count != 0}
    want = {r.title: r.like_count for r in tables.like_counts_from_log(spark, folder).collect()}
    assert final == want


def test_several_values_are_followed_in_one_pass(spark):
    rows = [(key, position, value, 1) for key, position, value in _rows(5)]
    df = spark.createDataFrame(rows, "key string, position bigint, value bigint, one bigint")
    both = running_aggregate(df, "key", ["position"], ["value", "one"], "sum", 5, ["total", "n"], ["total_after", "n_after"])
    found = both.collect()
    assert {(r.key, r.position): (r.total, r.total_after) for r in found} == _scan([r[:3] for r in rows], lambda a, b: a + b, 0)
    ones = [(key, position, one) for key, position, _, one in rows]
    assert {(r.key, r.position): (r.n, r.n_after) for r in found} == _scan(ones, lambda a, b: a + b, 0)


def test_longer_logs_get_more_tasks_for_sittings(spark, test_data, monkeypatch):
    log = tables.rating_log(spark, os.path.join(test_data, "sf0.001"))
    usual = sorted(histories.rating_sessions(log).collect())
    monkeypatch.setattr(histories, "TASK_ROWS", log.count() // 9)
    more = histories.rating_sessions(log)
    assert sorted(more.collect()) == usual
    assert more.rdd.getNumPartitions() >= 9
