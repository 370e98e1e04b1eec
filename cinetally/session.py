"""Session helpers: the shared working folder and lineage cuts.

Intermediate tables and the outputs of table-driven runs go under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Nothing is
written to a machine-local temporary folder on a cluster. On a ``local[...]`` master
with no checkpoint folder configured, a fresh temporary folder is chosen, since a single
machine is then the whole cluster.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("cinetally")


def recommended_session(app_name: str = "cinetally", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: adaptive execution, UTC, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on local masters if missing."""
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
        return context.getCheckpointDir()
    if context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cinetally-checkpoints-"))
        log.warning("spark.checkpoint.dir is not set; using %s", context.getCheckpointDir())
        return context.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/cinetally/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later reads (several sinks, counters, the returned table) use the stored rows, and a
    lost executor costs a re-read instead of a recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
