"""From raw documents to encoded training text.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last return the
columns of ``documents``; the last adds the token ids. :func:`run` writes the result of each stage
as Parquet to the shared checkpoint folder and reads it again for the next, so a lost executor
never costs more than the stage at hand.

What becomes of odd rows: documents without a letter have no language and go in the first stage, null and
empty texts among them. Repeated rows stay or go together. Rows that share an id are told apart by their text,
and rows without an id are all kept by the second stage. Texts of any length are read as a whole. An empty
table gives an empty result, and columns that ``documents`` doesn't have pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import decontaminate, language, pii, simhash
from cinetally.llm.bpe import Tokenizer
from cinetally.llm.queries import ranks_file
from cinetally.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that their labels teach; the rest go."""
    return language.in_known_language(docs, language.learn_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``token_ids`` and ``n_tokens``."""
    return Tokenizer(spark, ranks_file()).encode(docs).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
