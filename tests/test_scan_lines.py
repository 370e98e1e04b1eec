"""Reading folders of text as numbered lines."""

from __future__ import annotations

import os
from collections import Counter

from line_files import write_files

from cinetally.sources.lines import numbered_output, read_lines, scan_lines


def _rows(spark, folder):
    return sorted(
        (r.file_name, r.line_no, r.line, r.is_first_line) for r in scan_lines(spark, folder).collect()
    )


def test_line_endings_subfolders_and_hidden_files(spark, workdir):
    # A byte-order mark at the start of a file is not part of its first line.
    write_files(
        workdir,
        {
            "exports/daily/a b.csv": "h1\nl1\r\nl2\rl3\n\nl5",
            "exports/x+y.csv": "﻿UserID\n",
            "_SUCCESS": "",
            "exports/.hidden": "nope\n",
            "_temporary/part": "nope\n",
        },
    )
    assert _rows(spark, workdir) == [
        ("exports/daily/a b.csv", 0, "h1", True),
        ("exports/daily/a b.csv", 1, "l1", False),
        ("exports/daily/a b.csv", 2, "l2", False),
        ("exports/daily/a b.csv", 3, "l3", False),
        ("exports/daily/a b.csv", 4, "", False),
        ("exports/daily/a b.csv", 5, "l5", False),
        ("exports/x+y.csv", 0, "UserID", True),
    ]


def test_first_line_found_when_files_are_split(spark, workdir):
    lines = [f"{i},{i % 7},4.5,{i}" for i in range(20000)]
    write_files(workdir, {"big/one.csv": "\n".join(lines) + "\n", "big/two.csv": "a\nb\n"})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        scanned = scan_lines(spark, os.path.join(workdir, "big"))
        assert scanned.rdd.getNumPartitions() > 5
        rows = scanned.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    one = sorted((r.line_no, r.line, r.is_first_line) for r in rows if r.file_name == "one.csv")
    assert [(n, text) for n, text, _ in one] == list(enumerate(lines))
    assert [n for n, _, first in one if first] == [0]
    assert sum(1 for r in rows if r.is_first_line) == 2


def test_written_output_numbering(spark, workdir):
    write_files(workdir, {"out/part-00001": "c\nd\n", "out/part-00000": "a\nb\n", "out/_SUCCESS": ""})
    got = sorted(tuple(r) for r in numbered_output(scan_lines(spark, os.path.join(workdir, "out"))).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_invalid_bytes_become_replacement_characters(spark, workdir):
    with open(os.path.join(workdir, "old.csv"), "wb") as handle:
        handle.write("1,Été\n".encode("latin-1") + "2,Été\n".encode())
    assert [r.line for r in scan_lines(spark, workdir).orderBy("line_no").collect()] == ["1,�t�", "2,Été"]


def test_first_lines_in_one_pass(spark, workdir):
    """Small files, empty ones and a file of many splits, with settings that would pack them together."""
    files = {f"d{i % 3}/f{i}.csv": "".join(f"{i},{k}\n" for k in range(i % 4)) for i in range(60)}
    files["large.csv"] = "head\n" + "some longer line of text\r\n" * 20_000
    write_files(workdir, files)
    names = {"spark.sql.files.maxPartitionBytes": "100000b", "spark.sql.files.maxPartitionNum": "2", "spark.sql.files.openCostInBytes": "0"}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        lines = read_lines(spark, workdir)
        assert lines.columns == ["file_name", "line", "is_first_line"]
        assert lines.rdd.getNumPartitions() > 45
        plan = lines._jdf.queryExecution().toString()
        assert plan.split("== Physical Plan ==")[1].count("Scan text") == 1
        numbered = scan_lines(spark, workdir).select(*lines.columns)
        assert Counter(map(tuple, lines.collect())) == Counter(map(tuple, numbered.collect()))
        assert lines.where("is_first_line").count() == 46
        joined = lines.join(spark.createDataFrame([("large.csv",)], "file_name string"), "file_name")
        assert joined.where("is_first_line").first().line == "head"
    finally:
        for name in names:
            spark.conf.unset(name)
