"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "rating_log",
    "rating_lines",
    "movie_lines",
    "favourite_lines",
    "named_favourite_lines",
    "like_count_lines",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value is not None:
        return value.replace(tzinfo=None) if value.tzinfo else value
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> str:
    """Empty when the Spark result and the SQL result hold the same rows."""
    columns, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != columns:
        return f"columns differ: spark {spark_df.columns} vs sql {columns}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (
        f"{sum((got - want).values())} unexpected rows, e.g. {extra}; "
        f"{sum((want - got).values())} missing rows, e.g. {missing}"
    )
