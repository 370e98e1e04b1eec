from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinetally.llm.resampling import learn_head, rank_by_target, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, with_pairs):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])] if with_pairs else []
    return words, [zlib.crc32(f.encode()) % 97 for f in words + pairs]


def plain_ranks(docs, target, with_pairs, percent, min_words):
    source = Counter(b for _, t in docs for b in features(t, with_pairs)[1])
    wanted = Counter(b for t in target for b in features(t, with_pairs)[1])
    s, t = sum(source.values()) + 97, sum(wanted.values()) + 97
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(97)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text, with_pairs)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"5:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append((doc_id, len(words), len(found), weight, score))
    order = sorted((-r[4], r[0] is not None, r[0] or 0) for r in rows if r[1] >= min_words)
    return rows, order[: len(order) * percent // 100]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    words = ["the"] * 30 + ["Été", "日本", "x1", "and", "boat", "ZEBRA"] + [f"w{i}" for i in range(200)]
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(150)]
    return rows + [(200, None), (201, ""), (202, "?! --"), (None, "the boat and the zebra"), (203, "word " * 50_000)]


@pytest.mark.parametrize("with_pairs", [False, True])
def test_equals_a_plain_loop(spark, docs, with_pairs):
    target = ["boat boat w1 w2 w3", "Zebra and boat", None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("mine"))
    options = {"percent": 20, "min_words": 5, "with_pairs": with_pairs, "buckets": 97, "seed": 5}
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = rank_by_target(frame, wanted, **options).collect()
    rows, drawn = plain_ranks(docs, target, with_pairs, 20, 5)
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in found) == Counter(rows)
    ranked = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(-r.score, r.doc_id is not None, r.doc_id or 0) for r in ranked] == drawn
    kept = resample(frame, wanted, **options)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in ranked}


def test_the_head_changes_no_bucket(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    none, some, all_words = (learn_head(frame, "text", 97, True, most) for most in (0, 20, 10_000))
    assert len(none.states) == 0 and len(some.states) == len(some.pairs) == 20 and b"the" in some.states
    for _, text in docs[:-1]:
        words, expected = features(text, True)
        for head in (none, some, all_words):
            assert head.features([w.encode() for w in words]).tolist() == expected


def test_nothing_to_draw_from(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert rank_by_target(frame.limit(0), frame).count() == 0
    assert rank_by_target(frame, frame.limit(0)).count() == len(docs)
