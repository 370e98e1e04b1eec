"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; near-equal texts differ in few of them. To find all fingerprints
within ``max_bits`` of each other, each one goes into ``2 ** (max_bits + 1) - 1`` tables, keyed
by the bits that the table's mask keeps. The masks are built so that any ``max_bits`` positions
are left out together by at least one of them, hence no pair within the radius is missed.

Fingerprints that meet another one in some table are then linked without comparing all pairs
of a bucket: two of them are within the radius just when changing up to half of it in either
gives a common value. Each fingerprint is sent to those values, and all that meet are linked
to the least of them. That takes rows in proportion to the fingerprints, however many are alike.

Defined results for odd rows: a text without words, or null, has the fingerprint 0, which links
like any other; rows with equal texts share a fingerprint; a null id never names a group, unless
the group has no other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.components import connected_components
from cinetally.session import materialize

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, to bound memory for very long texts.
BLOCK = 1 << 15


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    edges = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in edges], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's word shingles as ``bigint``; repeated shingles count each time."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return compute(F.coalesce(text, F.lit("")))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one leaves out any ``max_bits`` given positions.

    Every position gets a nonzero vector of ``max_bits + 1`` bits, and every nonzero vector has
    a mask: the positions whose vectors have an odd number of bits in common with it. The
    vectors of ``max_bits`` positions can't span the whole space, so some mask's vector is
    orthogonal to all of them.
    """
    tables = (1 << (max_bits + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if (v & (i % tables + 1)).bit_count() % 2)
        for v in range(1, tables + 1)
    ]


def _changes(most: int) -> list[tuple[int, int]]:
    """Every choice of up to ``most`` bits, with its number of bits."""
    return [
        (n, _signed(sum(1 << i for i in chosen)))
        for n in range(most + 1)
        for chosen in combinations(range(BITS), n)
    ]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    masks = F.array(*[F.struct(F.lit(i), F.lit(_signed(m))) for i, m in enumerate(covering_masks(max_bits))])
    placed = fingerprints.select("fingerprint", F.explode(masks).alias("table")).select(
        "fingerprint",
        F.col("table.col1").alias("table"),
        F.col("fingerprint").bitwiseAND(F.col("table.col2")).alias("bucket"),
    )
    shared = placed.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    candidates = placed.join(shared, ["table", "bucket"], "left_semi").select("fingerprint").distinct()

    near, far = max_bits // 2, max_bits - max_bits // 2
    changes = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(x).alias("x")) for n, x in _changes(far)])
    reached = candidates.select("fingerprint", F.explode(changes).alias("change")).select(
        "fingerprint",
        F.col("change.n").alias("n"),
        F.col("fingerprint").bitwiseXOR(F.col("change.x")).alias("value"),
    )
    # One side comes within half the radius, rounded down, the other within the rest.
    met = reached.groupBy("value").agg(
        F.min(F.when(F.col("n") <= near, F.col("fingerprint"))).alias("a"),
        F.collect_set("fingerprint").alias("all"),  # at most as many as there are changes
    )
    return (
        met.where(F.col("a").isNotNull() & (F.size("all") > 1))
        .select("a", F.explode("all").alias("b"))
        .where("a != b")
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id, text_hash, fingerprint, component_id, keeper`` for every row.

    ``keeper`` is the least ``id, text_hash`` of the row's group. It tells groups apart even if ids repeat.
    """
    prints = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    document = F.when(F.col("id").isNotNull(), F.struct("id", "text_hash"))
    distinct = prints.groupBy("fingerprint").agg(F.min(document).alias("least"))
    components = connected_components(linked_fingerprints(distinct, max_bits))
    placed = distinct.join(
        components.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    named = placed.groupBy("component").agg(F.min("least").alias("keeper"))
    by_print = placed.join(named, "component").select("fingerprint", "keeper", F.col("keeper.id").alias("component_id"))
    return prints.join(by_print, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the least id among the documents that can be reached over links between
    fingerprints that differ in at most ``max_bits`` bits.
    """
    groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    return groups.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``docs`` with one document of each group, the one with the least id.

    A document is an id with its text: rows that repeat both stay or go together, and rows that
    share an id but not their text are judged each by its own group. Rows without an id can't be
    told apart by it and stay.
    """
    groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    goes = (F.col("id") != F.col("keeper.id")) | (F.col("text_hash") != F.col("keeper.text_hash"))
    copies = groups.where(goes).select(F.col("id").alias("copy"), F.col("text_hash").alias("copied_text"))
    same = (docs[id_col] == copies["copy"]) & (F.xxhash64(docs[text_col]) == copies["copied_text"])
    return docs.join(copies, same, "left_anti")
