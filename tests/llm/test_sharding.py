from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from cinetally.llm import sharding


def shards(spark, keys, count):
    rows = spark.range(keys).select("id", sharding.jump_shard(F.col("id"), count).alias("s"))
    return {r.id: r.s for r in rows.collect()}


def test_appended_shards_take_rows_only_into_themselves(spark):
    before = shards(spark, 6000, 1)
    assert set(before.values()) == {0}
    for count in (2, 3, 7, 8, 9, 60, 61):
        after = shards(spark, 6000, count)
        last = max(before.values())
        assert all(after[k] == before[k] or after[k] > last for k in before)
        sizes = Counter(after.values())
        assert len(sizes) == count and max(sizes.values()) < 6000 / count * 1.2 + 60
        before = after


def test_a_second_pass_ends_as_a_single_one(spark, monkeypatch):
    expected = shards(spark, 500, 30)
    monkeypatch.setattr(sharding, "USUAL_STOPS", 2)
    assert shards(spark, 500, 30) == expected


def test_slots_have_no_gaps_and_odd_rows_have_a_place(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, "é"), *[(i, "t" * i) for i in range(2, 400)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x"))
    found = sharding.shard_documents(docs, 8).collect()
    assert len(found) == len(rows)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r.size, r.text_crc32) for r in found if r.doc_id is None} == {(1, 0), (3, zlib.crc32("é".encode()))}
    assert all(r.grown_shard in (r.shard, 8) for r in found)
    assert sharding.shard_documents(docs.limit(0), 8).count() == 0


def test_no_python_on_the_executors(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = sharding.shard_documents(docs, 8)._jdf.queryExecution().toString()
    assert "EvalPython" not in plan
