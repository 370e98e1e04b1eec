"""Drawing documents that look like a target collection.

A text's features are its words and, if asked for, pairs of neighbouring words. Each falls into
one of a fixed number of buckets by its CRC-32. A bucket that is more common in the target than in
the documents has a positive gain, and a document's weight is the mean gain of its features. A
random number from the document's id is added, such that taking the greatest sums draws documents
without replacement with odds that follow their weights (the Gumbel top-k trick).

Few features make up most of a corpus. The frequent words, with the state of their CRC, and the
frequent pairs, with their bucket, are found first and sent to all tasks: the *head*. A feature
of the head is looked up; one of the tail is computed from its bytes, for a pair by going on from
the state of its first word. Both give the same buckets, so the head's choice changes the time
taken but no result. All counts cover all rows.

Defined results for odd rows: a null text counts as empty; a text without words has weight 0; equal
texts have equal weights; rows that repeat an id share their random number and are ranked one by
one; a null id draws like an empty one. Without target texts every gain only reflects the documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.sharding import add_slots
from cinetally.session import materialize

BUCKETS = 10_000
#: The most words, and the most pairs, in the head.
HEAD = 1 << 14
#: ASCII characters that part words; all others, lower-cased, belong to them.
NOT_WORDS = {*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
SPACED = bytes(0x20 if i in NOT_WORDS else i for i in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(SPACED).split()


class _States(dict):
    """The CRC of each frequent word; others are computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


@dataclass(frozen=True)
class Head:
    """Frequent words with their CRC, and frequent pairs with their bucket."""

    buckets: int = BUCKETS
    with_pairs: bool = False
    states: _States = field(default_factory=_States)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)

    def features(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every feature of a text."""
        states = list(map(self.states.__getitem__, words))
        found = np.array(states, np.int64) % self.buckets
        if not self.with_pairs:
            return found
        known, size = self.pairs.get, self.buckets
        second = [
            zlib.crc32(b" " + pair[1], state) % size if (bucket := known(pair)) is None else bucket
            for pair, state in zip(zip(words, words[1:]), states)
        ]
        return np.concatenate([found, np.array(second, np.int64)])


def _frequent(counts: Counter, most: int) -> Counter:
    return Counter(dict(counts.most_common(most)))


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def learn_head(docs: DataFrame, text_col: str, buckets: int, with_pairs: bool, most: int = HEAD) -> Head:
    """The most frequent words and pairs of all documents.

    Each task counts in bounded memory, forgetting rare features when it has met too many, and
    reports its ``most`` frequent ones. They are added up, so the driver gets ``most`` of each.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[Counter] = [Counter(), Counter()]
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py())
                seen[0].update(words)
                if with_pairs:
                    seen[1].update(map(b" ".join, zip(words, words[1:])))
                seen = [_frequent(s, 4 * most) if len(s) > 16 * most else s for s in seen]
        for size, counts in enumerate(seen, 1):
            top = counts.most_common(most)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64()), pa.array([size] * len(top), pa.int32())],
                ["feature", "n", "size"],
            )

    found = _texts(docs, text_col).mapInArrow(count, "feature binary, n long, size int")
    totals = found.groupBy("size", "feature").agg(F.sum("n").alias("n"))

    def top(size: int) -> list[bytes]:
        rows = totals.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(most).collect()
        return [bytes(r.feature) for r in rows]

    totals = materialize(totals)
    states = _States((word, zlib.crc32(word)) for word in top(1))
    pairs = {tuple(pair.split(b" ")): zlib.crc32(pair) % buckets for pair in top(2)} if with_pairs else {}
    return Head(buckets, with_pairs, states, pairs)


def bucket_totals(docs: DataFrame, text_col: str, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(known.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(known.features(words_of(text.as_py())), minlength=known.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = _texts(docs, text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(head.buckets, np.int64)
    for row in counted.collect():  # at most one row for each bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target, in thousandths of a natural logarithm.

    Every bucket counts once more than it was seen, so none is impossible.
    """
    of_source, of_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1) * of_source / ((s + 1) * of_target) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weighed(docs: DataFrame, text_col: str, head: Head, gains: np.ndarray) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        known, gain = shared.value
        rows = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts.cast(pa.binary())):
            words = words_of(text.as_py())
            features = known.features(words)
            rows[:, i] = len(words), len(features), gain[features].sum() // max(len(features), 1)
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], ["n_words", "n_features", "weight"])

    return weigh(F.coalesce(F.col(text_col), F.lit("")))


def _luck(doc_id: Column, seed: int) -> Column:
    """A Gumbel-distributed random number that depends on the id and the seed, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def rank_by_target(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 10,
    min_words: int = 20,
    with_pairs: bool = False,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """``<id_col>, text_hash, n_words, n_features, weight, score, rank`` for every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn. They are
    ranked from 1 by falling score; the others have no rank. ``text_hash`` is the ``xxhash64`` of the text.
    """
    head = learn_head(docs, text_col, buckets, with_pairs)
    gains = bucket_gains(bucket_totals(docs, text_col, head), bucket_totals(target, text_col, head))
    scored = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            _weighed(docs, text_col, head, gains).alias("found"),
        ).select("id", "text_hash", "found.*")
    ).withColumn("score", F.col("weight") + _luck(F.col("id"), seed))
    candidates = F.col("n_words") >= min_words
    drawn = scored.where(candidates).count() * percent // 100
    placed = add_slots(
        scored.withColumns({"candidate": candidates, "lack": -F.col("score")}), "candidate", ["lack", "id", "text_hash"]
    )
    rank = F.when(F.col("candidate") & (F.col("slot") < drawn), F.col("slot") + 1)
    return placed.select(
        F.col("id").alias(id_col), "text_hash", "n_words", "n_features", "weight", "score", rank.alias("rank")
    )


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents drawn by :func:`rank_by_target`. Rows with the same id and text go together."""
    ranked = rank_by_target(docs, target, id_col, text_col, **options).where("rank is not null")
    drawn = ranked.select(F.col(id_col).alias("_drawn_id"), F.col("text_hash").alias("_drawn_text"))
    same = docs[id_col].eqNullSafe(drawn["_drawn_id"]) & (F.xxhash64(docs[text_col]) == drawn["_drawn_text"])
    return docs.join(drawn, same, "left_semi")
