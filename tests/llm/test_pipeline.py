from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_adds_tokens(spark, test_data):
    folder = os.path.join(test_data, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*columns, "token_ids", "n_tokens"]
    assert result.where(F.col("text").rlike(r"[a-z]@[a-z]+\.example")).isEmpty()
    assert result.select("doc_id").distinct().count() == result.count()


def test_odd_rows(spark, test_data, workdir):
    docs = spark.read.parquet(os.path.join(test_data, "sf0.001", "documents.parquet"))
    text = docs.where("lang = 'en'").first().text
    long = " ".join(random.Random(1).choices(text.split(), k=200_000))
    # All values are made up for the test.
    odd = [(-1, None), (-2, ""), (-3, "12 34"), (-4, long), (-5, text + " my password: P@ssw0rd!x"), (-5, long[: len(text) // 2]), (None, text), (-6, text), (-6, text)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).repartition(3).write.parquet(f"{workdir}/documents.parquet")
    spark.read.parquet(os.path.join(test_data, "sf0.001", "benchmark.parquet")).write.parquet(f"{workdir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, workdir)
    kept = {r.doc_id: r for r in result.where("doc_id is null or doc_id < 0").select("doc_id", F.length("text").alias("n"), "n_tokens").collect()}
    assert not {-1, -2, -3} & set(kept) and None in kept
    assert kept[-4].n == len(long) and kept[-4].n_tokens > len(long) / 10
    assert result.where(F.col("text").contains("P@ssw0rd")).isEmpty()
