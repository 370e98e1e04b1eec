"""Predicted ratings, and the merged catalogue as files."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F
from cinetally.plans import tables
from cinetally.sources.ingest import read_catalogue
from cinetally.sources.sinks import CATALOGUE_HEADER, write_catalogue

SCHEMA = "user_id string, movie_id string, rating double, as_of timestamp"
OLD, NEW = datetime(2025, 5, 1, tzinfo=timezone.utc), datetime(2026, 5, 1, tzinfo=timezone.utc)
SINCE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _error(rows, prediction):
    return rows.agg(F.sqrt(F.avg((F.col("rating") - prediction) ** 2))).first()[0]


def test_predictions_beat_the_mean_on_newer_ratings(spark, test_data):
    folder = f"{test_data}/sf0.01"
    rated = tables.latest_ratings(spark, folder).where("rating between 0.5 and 5.0")
    mean = rated.where(F.col("as_of") < tables.HELD_OUT_SINCE).agg(F.avg("rating")).first()[0]
    predicted = tables.predict_ratings(spark, folder)
    assert predicted.count() == rated.where(F.col("as_of") >= tables.HELD_OUT_SINCE).count()
    assert predicted.where("prediction between 0.5 and 5.0").count() == predicted.count()
    assert _error(predicted, F.col("prediction")) <= 0.97 * _error(predicted, F.lit(mean))


def test_written_catalogue_reads_back(spark, workdir):
    movies = [(f"{i}", f'"Film, The {i}" (1990),Drama|War') for i in range(50)] + [("", "No id (1991)"), ("x", "")]
    path = os.path.join(workdir, "catalogue")
    write_catalogue(spark.createDataFrame(movies, "movie_id string, movie_name string").repartition(3), path)
    for file in glob.glob(f"{path}/part-*"):
        with open(file) as handle:
            assert handle.readline() == f"{CATALOGUE_HEADER}\n"
    read = read_catalogue(spark, path)
    assert sorted((r.movie_id, r.movie_name) for r in read.collect()) == sorted(movies)
    assert read.where("damaged").isEmpty()
