from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from cinetally.llm.components import connected_components
from cinetally.llm.simhash import (
    BITS,
    covering_masks,
    fingerprint_of,
    linked_fingerprints,
    near_duplicate_groups,
    without_near_duplicates,
)


def groups_of(nodes, edges):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_every_choice_of_bits_is_left_out_by_some_mask(max_bits):
    masks = covering_masks(max_bits)
    for chosen in combinations(range(BITS), max_bits):
        assert any(not any(mask >> bit & 1 for bit in chosen) for mask in masks)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_what_all_pairs_would(spark, max_bits):
    rng = random.Random(5)
    values = {0, (1 << 63) - 1, -1}
    for _ in range(12):
        center = rng.getrandbits(64) - (1 << 63)
        for _ in range(12):
            flips = sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4)))
            values.add(center ^ flips)
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    expected = groups_of(values, [p for p in combinations(values, 2) if apart(*p) <= max_bits])
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    pairs = [tuple(r) for r in edges.collect()]
    assert all(apart(a, b) <= max_bits for a, b in pairs)
    assert groups_of(values, pairs) == expected
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1400)] + [(7, 7), (1000, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(1000, 1400)}}


def test_fingerprint_counts_each_shingle():
    text = "A b  c\td a b c"
    shingles = ["a b c", "b c d", "c d a", "d a b", "a b c"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 5)
    assert fingerprint_of(text.encode(), 3) % (1 << 64) == bits
    assert fingerprint_of(b"One two", 3) % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint_of(b" \n", 3) == 0


def test_groups_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, "same text here now", 1), (3, "Same text  here now", 1), (None, "same text here now", 1),
            (9, None, 1), (8, "", 1), (2, long, 1), (1, "other words stand in this one", 1), (1, "other words stand in this one", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted(((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs).collect()))
    assert found == [(-1, 3), (1, 1), (1, 1), (2, 2), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 1, 2, 3, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_no_text_is_lost_where_ids_repeat(spark):
    one, other = "the quick brown fox jumps over it", "entirely different words stand here instead"
    rows = [(5, one), (7, one), (3, other), (5, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in without_near_duplicates(docs).collect()) == [(3, other), (5, one)]
    # Two spellings of one text under one id: the group still keeps a single document.
    spellings = spark.createDataFrame([(1, one), (1, one.upper()), (2, one + " ")], "doc_id long, text string")
    assert without_near_duplicates(spellings).count() == 1


def test_one_row_of_every_group_stays(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(12)) for _ in range(20)]
    rows = list({(rng.randint(0, 15), rng.choice(texts)) for _ in range(150)})
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})
    assert all(r.doc_id == min(i for i, t in rows if t == r.text) for r in kept)
