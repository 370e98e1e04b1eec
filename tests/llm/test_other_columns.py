"""Columns beside the ones an operator reads pass through, whatever they are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinetally.llm import decontaminate, language, licenses, pii, quality, simhash, urls
from cinetally.llm.bpe import Tokenizer
from cinetally.llm.queries import ranks_file

#: Names that the operators use or add themselves, and one that needs quoting.
NAMES = (
    "a.b", "accepted", "bucket", "chunk", "cleaned", "copy", "doc", "fingerprint", "host", "id", "item", "language",
    "licenses", "lost", "n", "n_words", "page", "path", "row", "rule", "spans", "text_hash", "token_ids", "verdict",
    "_features", "_grams", "_kept", "_language", "_lines", "_template", "_words",
)


@pytest.fixture(scope="module")
def docs(spark):
    greeting = "Good morning to all of you. How was the long way home?"
    rows = [(1, greeting, "en"), (1, greeting, "en"), (2, None, None), (3, "", "en"), (None, "word " * 30, "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return frame.select("*", F.lit("http://a.net/x").alias("url"), *[F.lit("mine").alias(n) for n in NAMES])


OPERATORS = {
    "encode": (lambda d: Tokenizer(d.sparkSession, ranks_file()).encode(d), {"token_ids"}),
    "encode in chunks": (lambda d: Tokenizer(d.sparkSession, ranks_file()).encode(d, chunk_chars=9), {"token_ids"}),
    "identify": (lambda d: language.identify(d, language.learn_languages(d)), {"language"}),
    "clean lines": (quality.clean_lines, {"cleaned", "lost", "accepted"}),
    "statistics": (quality.text_statistics, {"n_words"}),
    "licences": (licenses.scan_licenses, {"licenses"}),
    "personal data": (pii.find_personal_data, {"spans"}),
    "urls": (lambda d: urls.judge(d, {"a.net/": "block", "b.org/": "allow"}), {"host", "path", "rule", "verdict"}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_only_added_columns_are_replaced(docs, name):
    operator, added = OPERATORS[name]
    for rows, count in ((docs, 5), (docs.limit(0), 0)):
        found = operator(rows)
        assert len(found.columns) == len(set(found.columns))
        assert set(docs.columns) <= set(found.columns)
        result = found.collect()
        assert len(result) == count
        assert all(r[n] == "mine" for r in result for n in set(NAMES) - added)


def test_filters_keep_all_columns(spark, docs):
    benchmark = spark.createDataFrame([("i", "How many of the old boats came home that day?")], "item_id string, text string")
    for kept in (simhash.without_near_duplicates(docs), decontaminate.without_leaks(docs, benchmark), pii.redact(docs)):
        assert kept.columns == docs.columns
        assert all(r[n] == "mine" for r in kept.collect() for n in NAMES)


def test_pipeline_stages_keep_all_columns(spark, docs, test_data):
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, f"{test_data}/sf0.001")
        assert set(docs.columns) <= set(result.columns)
        assert {r.text for r in result.collect()} <= {r.text for r in docs.collect()}
