"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution, and maps that
# keep the last value of a repeated JSON key (as JSON parsers commonly do).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the source line of every column expression takes longer than most jobs on small tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vectorlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def spark_job(fn):
    """Mark a job of (spark, data_dir, ...): applies the session settings it relies on."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_session_defaults(spark)
        return fn(spark, *args, **kwargs)
    return run


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, and jobs that must leave tables
    behind write them below it unless ``spark.vectorlake.store`` names a store.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        # Without a named folder, use one below the warehouse, which a cluster
        # keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
        configured = f"{warehouse}/_vectorlake_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Folder of the layer store that writing jobs update.

    ``spark.vectorlake.store`` names a persistent store.  Without it each run
    gets a fresh store below the checkpoint folder, seeded from the input tables.
    """
    configured = spark.conf.get("spark.vectorlake.store", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/vectorlake-store-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"



def checkpoint_counting(df, condition):
    """Reliable checkpoint of ``df`` that also returns how many rows meet
    ``condition``, gathered while the checkpoint is written (no extra job)."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    obs = Observation()
    kept = df.observe(obs, F.count_if(condition).alias("n")).checkpoint(eager=True)
    return kept, int(obs.get["n"] or 0)
