"""Each corpus operator over a folder of Parquet tables.

Every function takes ``(spark, folder)`` and returns one row for each document or page: a compact
digest of what the operator found, fit for comparing runs and for joining back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import decontaminate, language, licenses, pii, quality, resampling, sharding, simhash, superminhash, urls
from cinetally.llm.bpe import Tokenizer
from cinetally.llm.labelled_urls import labelled_urls

RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8
MIN_WORDS = 50
#: Editors' verdicts on sites and the sections of sites.
SITE_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}
LISTED_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The multilingual byte-level vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    tokenizer = Tokenizer(spark, ranks_file())
    encoded = tokenizer.encode(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near-equal documents for every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document among eight shards, and its shard among nine."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.learn_languages(docs.where("not held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Size and repetition of every document, and whether line-first cleaning keeps it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.text_statistics(quality.clean_lines(docs))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("accepted")).alias("kept"),
        "lost",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by a site rule or the learned model."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = urls.judge(pages, SITE_RULES, labelled_urls(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: where names of licences stand, and all labels."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("licenses.places", lambda p: p["phrase"].isin(*licenses.NAMES))
    return found.withColumn("named", named).select(
        "doc_id",
        "licenses.n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("named.label")), ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
        "licenses.permitted",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers and names."""
    found = decontaminate.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "share", "verbatim")


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the common kinds."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in LISTED_KINDS
    ]
    common = F.filter("spans", lambda s: s["kind"].isin(*LISTED_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_listing(common), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark, and the tenth that is drawn by it."""
    ranked = resampling.rank_by_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share most of their word pairs, and whether a document stands for its group."""
    groups = superminhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
