"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder named by the
session setting ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage, so it is read from the session and never invented there; only a local
session (tests, a laptop) gets a fresh temporary folder when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings every job here relies on: UTC timestamps, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting), Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}


def build_session(master: str | None = None, app_name: str = "pictor",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local
    session without either gets a new temporary folder as its context checkpoint
    folder; any other session must configure one.  (The setting itself cannot be
    changed on a running session.)
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        _ensure_context_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder on shared storage; "
            "jobs keep checkpoints and intermediate tables there")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pictor-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _ensure_context_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """Computes ``df`` once, writes it under the shared folder and reads it back.

    Used where a narrow derived table (such as content digests) would otherwise be
    recomputed from a wide scan (such as pixel data) by several branches of a plan.
    The written copy also cuts lineage, so lost executors re-read it instead of
    recomputing the scan.  (A single write job; an uncached ``checkpoint()`` would
    compute its input twice.)
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spreads a small input over all cores before a heavy per-row Python stage.

    A scan of a large table already has many more partitions than cores and is
    returned as is; a table stored in few row groups (one file, say) would otherwise
    run the whole stage in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_SHIPPED_SETTING = "spark.pictor.pythonPackageShipped"


def ensure_workers_import(spark: SparkSession) -> None:
    """Makes the package importable by Python workers of a local session.

    Python stages pickle functions by module reference.  On a cluster the package
    is installed on the executors like any dependency; a local session started from
    another folder gets a zip of the package through ``addPyFile`` once.
    """
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        return
    if spark.conf.get(_SHIPPED_SETTING, "false") == "true":
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pictor-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "pictor"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="pictor")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_SETTING, "true")


# Data sent to a Python worker at a time, of which it holds several copies.
_BATCH_SETTING, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Lets Python workers import the package and, unless the session sets it, take small batches."""
    ensure_workers_import(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
