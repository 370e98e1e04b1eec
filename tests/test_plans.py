"""Physical plans: scans read only the needed columns, and aggregates combine before shuffling."""

from __future__ import annotations

import os
import re

import pytest
from plan_text import plan_of

from cinetally.plans import jobs, tables
from cinetally.sources.lines import scan_lines


@pytest.fixture(scope="module")
def small(test_data):
    return os.path.join(test_data, "sf0.001")


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def _partial_aggregates_below_key_exchange(plan: str, key: str) -> bool:
    """An aggregate node sits right under an exchange hash-partitioned on ``key``."""
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    for i, line in enumerate(lines):
        if "Exchange" in line and i + 1 < len(lines) and "Aggregate" in lines[i + 1]:
            number = re.search(r"\((\d+)\)", line).group(1)
            details = plan.split(f"({number}) Exchange", 1)[1].split("\n(", 1)[0]
            if f"hashpartitioning({key}#" in details:
                return True
    return False


def test_favourite_per_user_reads_three_columns_and_combines_per_task(spark, small):
    plan = plan_of(tables.favourite_per_user(spark, small))
    assert _read_schemas(plan) == ["struct<user_id:string,movie_id:string,rating:double>"]
    assert _partial_aggregates_below_key_exchange(plan, "user_id")


def test_like_counts_combine_per_title_before_the_shuffle(spark, small):
    plan = plan_of(tables.like_counts_from_log(spark, small))
    assert _partial_aggregates_below_key_exchange(plan, "title")
    for schema in _read_schemas(plan):
        assert "event_id" not in schema and "arrived_at" not in schema


@pytest.mark.parametrize(
    "query",
    [
        tables.favourites_end_to_end,
        tables.like_groups_from_log,
        tables.quality_counters,
        tables.ingest_ratings_lenient,
        tables.approx_like_count_per_title,
    ],
)
def test_no_python_evaluation_in_table_jobs(spark, small, query):
    plan = plan_of(query(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize(
    "query",
    [
        tables.quality_counters,
        tables.favourites_tsv_output,
        tables.approx_favourite_user_count,
        tables.favourites_end_to_end_plan,
        tables.like_groups_from_log,
        tables.handoff_losses,
        tables.favourite_changes_from_log,
    ],
)
def test_single_partition_exchanges_only_carry_partial_aggregates(spark, small, query):
    """A shuffle into one partition may only move per-task partial results, never table rows."""
    plan = plan_of(query(spark, small))
    lines = plan.split("\n\n")[0].splitlines()
    for i, line in enumerate(lines):
        if "Exchange" not in line:
            continue
        number = re.search(r"\((\d+)\)", line).group(1)
        details = plan.split(f"({number}) ", 1)[1].split("\n(", 1)[0]
        if "SinglePartition" in details:
            assert "Aggregate" in lines[i + 1], line


def test_counters_scan_each_line_table_once(spark, small):
    """The status counts and the join counters of one input share a single scan of it."""
    df = tables.quality_counters(spark, small)
    df.collect()
    plan = plan_of(df)
    final_tree = plan.split("== Initial Plan ==")[0]
    scanned = []
    for number in re.findall(r"Scan parquet\s*\((\d+)\)", final_tree):
        details = plan.split(f"\n({number}) Scan parquet", 1)[1].split("\n(", 1)[0]
        scanned += re.findall(r"/(\w+)\.parquet\]", details)
    assert sorted(scanned) == ["favourite_lines", "movie_lines"]


def test_running_history_joins_back_by_broadcast(spark, small):
    """The carried values are bounded by the partition count; the rows are not shuffled to meet them."""
    plan = plan_of(tables.favourite_changes_from_log(spark, small))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_rating_lines_are_grouped_once(spark, small):
    """Favourites and line counts come from one aggregate that doesn't copy the lines."""
    combined, _ = jobs.lenient_favourite_stage(tables._lines(spark, small, "rating_lines"))
    assert "Expand" not in plan_of(combined)


def test_numbering_never_shuffles_lines(spark, workdir):
    """However many splits there are, only their summary moves."""
    with open(f"{workdir}/a.txt", "w", encoding="utf-8") as handle:
        handle.write("one\ntwo\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(scan_lines(spark, workdir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
