"""Language identification by the nearest of several centroids per language.

A text is a bag of character pairs and triples over its letters, hashed into a fixed number of
buckets, damped, weighted by inverse document frequency and scaled to length one. Each language
is described by a few centroids, found by clustering the vectors of labelled texts. A text gets
the language of the centroid with the greatest cosine. It is rejected if it lies much farther
from that language than nearly all labelled texts of its length. As short texts lie farther from
their language than long ones, the limit is learned for each length, from whole texts and from
their beginnings.

The model is learned from a bounded sample: about ``per_language`` distinct texts of each
language, chosen by a hash of the text. Prediction reads whole texts.

Defined results for odd rows: a null text or one without a letter is ``und``, with score 0, and
rejected; so is every text if nothing was labelled. A single letter is enough for a language. Of equally
near languages the first by name wins. Equal texts get equal results. An input column named like the
added one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.session import materialize

UNKNOWN = "und"
BUCKET_BITS = 15
PER_LANGUAGE = 400
CLUSTERS = 4
ROUNDS = 8
#: A text is rejected below this share of the similarity that all but ``OUTLIERS`` of its language's
#: examples of like length reach.
REJECT_SHARE = 0.5
OUTLIERS = 0.05
#: Characters in the beginnings of labelled texts that serve as examples of short texts.
BEGINNINGS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 256, 512, 1024)
#: Characters that are hashed at once, to bound memory for very long texts.
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    """Code points of the letters, with one zero at the start and after each run of letters."""
    parts, last = [np.zeros(1, np.uint32)], False
    for at in range(0, len(text) + 1, BLOCK):
        block = text[at : at + BLOCK].lower() + ("" if at + BLOCK <= len(text) else " ")
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _letters()[codes]
        kept = letters.copy()
        kept[1:] |= letters[:-1]
        kept[0] |= last
        last = letters[-1]
        parts.append(np.where(letters, codes, np.uint32(0))[kept])
    return np.concatenate(parts)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's letter pairs and triples fall into, and how often.

    The start and the end of a text bound its words as white space does, so one letter is enough.
    """
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    shift = np.uint32(32 - BUCKET_BITS)
    codes = _codes(text)
    for at in range(0, len(codes) - 1, BLOCK):
        c = codes[at : at + BLOCK + 2]  # the next block's first pair and triple begin where it does
        pairs = c[:-1] * np.uint32(2654435761) + c[1:] * np.uint32(2246822519)
        triples = pairs[:-1] * np.uint32(3266489917) + c[2:] * np.uint32(668265263)
        for hashes in (pairs[:BLOCK], triples[:BLOCK]):
            counts += np.bincount(hashes >> shift, minlength=len(counts))
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass(frozen=True)
class LanguageModel:
    """Centroids as columns, each with its language's place in ``languages``.

    ``usual`` has a row for each language, with the similarity that its examples reach by length.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    usual: np.ndarray

    def weigh(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf[buckets]
        return (weights / (np.linalg.norm(weights) or 1.0)).astype(np.float32)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether that is too far away."""
        buckets, counts = ngram_counts(text or "")
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids[buckets].T @ self.weigh(buckets, counts)
        best = int(near.argmax())
        owner = int(self.owners[best])
        score = min(1.0, max(0.0, float(near[best])))
        return self.languages[owner], score, score < REJECT_SHARE * float(self.usual[owner, _band(buckets)])


def _band(buckets: np.ndarray) -> int:
    """The length of a text, as the power of two in its number of distinct n-grams."""
    return len(buckets).bit_length() - 1


def _usual_similarity(bands: list[int], similarities: list[float]) -> np.ndarray:
    """For each band, what all but ``OUTLIERS`` of its similarities reach; where it has none, as in the band below."""
    bands_of, values = np.array(bands), np.array(similarities)
    usual = np.zeros(BUCKET_BITS + 1)
    for band in range(len(usual)):
        own = values[bands_of == band]
        usual[band] = np.quantile(own, OUTLIERS) if len(own) else usual[max(band - 1, 0)]
    return usual


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centroids of unit vectors."""

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    by_typicality = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    groups = np.array_split(by_typicality, min(clusters, len(vectors)))
    centroids = unit(np.stack([vectors[g].mean(axis=0) for g in groups]))
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = [g for g in range(len(centroids)) if (nearest == g).any()]
        centroids = unit(np.stack([vectors[nearest == g].mean(axis=0) for g in used]))
    return centroids


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` distinct texts of each language; all if there are fewer.

    The rate follows the number of distinct texts, so copies don't crowd out the others.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    texts = F.approx_count_distinct(F.xxhash64("text"))
    rates = rows.groupBy("lang").agg(F.least(F.lit(1.0), per_language / texts).alias("rate"))
    place = (F.xxhash64("text").cast("double") / float(1 << 63) + 1) / 2
    return rows.join(F.broadcast(rates), "lang").where(place <= F.col("rate")).select("lang", "text").distinct()


def _document_frequency(sample: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts have an n-gram, and how many of them each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << BUCKET_BITS) + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for text in batch["text"]:
                buckets, _ = ngram_counts(text.as_py())
                if len(buckets):
                    seen[buckets] += 1
                    seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    counted = sample.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    seen[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return int(seen[-1]), seen[:-1]


def _describe(texts: list[str], idf: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The centroids of one language's texts, one in each row, and the similarity that its texts reach by length."""
    size = len(idf)
    model = LanguageModel([], idf, np.zeros((size, 0), np.float32), np.zeros(0, int), np.zeros((0, 0)))
    whole = [c for c in map(ngram_counts, texts) if len(c[0])]
    if not whole:
        return None
    used = np.unique(np.concatenate([b for b, _ in whole]))
    vectors = np.zeros((len(whole), len(used)), np.float32)
    for i, (buckets, counts) in enumerate(whole):
        vectors[i, np.searchsorted(used, buckets)] = model.weigh(buckets, counts)
    found = _cluster(vectors, clusters)
    centroids = np.zeros((len(found), size), np.float32)
    centroids[:, used] = found
    bands, near = [], []
    for text in texts:
        for piece in (text, *(text[:n] for n in BEGINNINGS if n < len(text))):
            buckets, counts = ngram_counts(piece)
            if len(buckets):
                bands.append(_band(buckets))
                near.append(float((centroids[:, buckets] @ model.weigh(buckets, counts)).max()))
    return centroids, _usual_similarity(bands, near)


def learn_languages(
    labelled: DataFrame, per_language: int = PER_LANGUAGE, clusters: int = CLUSTERS
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled rows.

    Each language is learned in a task of its own, from its part of the sample. The driver gets only
    the centroids: ``clusters`` vectors for each language.
    """
    sample = materialize(_sample(labelled, per_language))
    texts, seen = _document_frequency(sample)
    idf = np.log((1 + texts) / (1 + seen)) + 1

    def learn(rows: pa.Table) -> pa.Table:
        found = _describe(sorted(rows["text"].to_pylist()), idf, clusters)
        parts = [[rows["lang"][0].as_py()], *([x.tobytes()] for x in found)] if found else [[], [], []]
        return pa.table(dict(zip(("lang", "centroids", "usual"), map(pa.array, parts, (pa.string(), pa.binary(), pa.binary())))))

    learned = sample.groupBy("lang").applyInArrow(learn, "lang string, centroids binary, usual binary").toArrow()
    rows = sorted(learned.to_pylist(), key=lambda r: r["lang"])
    centroids = [np.frombuffer(r["centroids"], np.float32).reshape(-1, len(idf)) for r in rows]
    return LanguageModel(
        [r["lang"] for r in rows],
        idf,
        np.ascontiguousarray(np.concatenate([*centroids, np.zeros((0, len(idf)), np.float32)]).T),
        np.repeat(np.arange(len(rows)), [len(c) for c in centroids]),
        np.array([np.frombuffer(r["usual"]) for r in rows]),
    )


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The language of a text as a struct of ``lang``, ``score`` (0 to 1) and ``rejected``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def classify(texts: pa.Array) -> pa.Array:
        rows = [shared.value.classify(t.as_py()) for t in texts]
        langs, scores, rejected = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    return classify(text)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``, the struct of :func:`language_of`."""
    return docs.withColumn(into, language_of(docs.sparkSession, F.col(text_col), model))


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without those that the model rejects."""
    return docs.where(~language_of(docs.sparkSession, F.col(text_col), model)["rejected"])


def held_out(id_col: Column) -> Column:
    """A fixed third of the documents, by their ids, that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 3 == 1, F.lit(False))
