"""Column expressions against straightforward Python statements of the Java rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cinetally.functions import text


def java_trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def java_split(s: str, d: str) -> list[str]:
    parts = s.split(d)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    return parts


def java_parse_int(s: str):
    m = re.fullmatch(r"[+-]?(\d+)", s)
    if not m:
        return None
    value = int(s)
    return value if -(2**31) <= value < 2**31 else None


SAMPLES = [
    "",
    " ",
    "\t a b \r",
    "\x00x\x1f",
    "1,2,3.5,",
    ",,,",
    "a,,b,,",
    ",a",
    "1\t2\t",
    "\t5",
    " y ",
    "﻿userId,movieId",
]


@pytest.mark.parametrize("value", SAMPLES)
def test_trim_and_split_match_java(spark, value):
    row = (
        spark.createDataFrame([(value,)], "s string")
        .select(
            text.java_trim("s").alias("t"),
            text.java_split("s", ",").alias("c"),
            text.java_split("s", "\t").alias("tab"),
        )
        .first()
    )
    assert row.t == java_trim(value)
    for got, delimiter in ((row.c, ","), (row.tab, "\t")):
        want = java_split(value, delimiter)
        if all(p == "" for p in want) and value:
            # A line made only of delimiters: one empty field instead of none.
            assert got == [""]
        else:
            assert got == want


RATING_LITERALS = {
    "4.5": 4.5,
    "5": 5.0,
    "4.50": 4.5,
    "-0.5": -0.5,
    "1e0": 1.0,
    "4.5f": 4.5,
    "3D": 3.0,
    ".5": 0.5,
    "1.": 1.0,
    "0x1p2": 4.0,
    "0x1.8p1d": 3.0,
    "Infinity": float("inf"),
    "-Infinity": float("-inf"),
    "+NaN": "nan",
}
NOT_LITERALS = ["", " ", "inf", "nan", "NAN", "infinity", "n/a", "abc", "four", "1,000", "0x1", "1e", "4.5ff", "NaNd"]


def test_rating_literals(spark):
    rows = [(k,) for k in [*RATING_LITERALS, *NOT_LITERALS]]
    got = {
        r.s: r.v
        for r in spark.createDataFrame(rows, "s string")
        .select("s", text.parse_rating("s").alias("v"))
        .collect()
    }
    for literal, value in RATING_LITERALS.items():
        if value == "nan":
            assert got[literal] != got[literal]
        else:
            assert got[literal] == value, literal
    for bad in NOT_LITERALS:
        assert got[bad] is None, bad


INT_CASES = ["7", "+7", "-3", "007", "0", "7.0", "1,000", "2147483647", "2147483648", "-2147483648",
             "-2147483649", "99999999999", "abc", "", "٣٤", "１２", "+", "--1"]


def test_int32_matches_integer_parse_int(spark):
    got = {
        r.s: r.v
        for r in spark.createDataFrame([(c,) for c in INT_CASES], "s string")
        .select("s", text.parse_int32("s").alias("v"))
        .collect()
    }
    for case in INT_CASES:
        assert got[case] == java_parse_int(case), case


@pytest.mark.parametrize(
    "name, title",
    [
        ("Red Kite (1995),Adventure|Comedy", "Red Kite (1995)"),
        ('"Harbour, The (2001)",Drama', '"Harbour, The (2001)'),
        ("Quiet (2015),(no genres listed)", "Quiet (2015),(no genres listed)"),
        ("Ten (Dix) (2002),Drama", "Ten (Dix) (2002)"),
        ("No Year,Horror", None),
        ("", None),
        (" (x) ", "(x)"),
    ],
)
def test_title_cut_after_last_paren(spark, name, title):
    got = spark.createDataFrame([(name,)], "n string").select(text.title_of("n").alias("t")).first().t
    assert got == title


def test_expressions_stay_in_the_jvm(spark):
    from plan_text import plan_of

    df = spark.createDataFrame([("1,2,3.5,9",)], "line string").select(
        text.parse_rating(text.java_trim(text.field(text.java_split("line", ","), 3))).alias("r"),
        text.parse_int32(F.lit("７")).alias("i"),
    )
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert df.first().r == 3.5 and df.first().i == 7
