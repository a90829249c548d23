"""Session settings and the shared folder used for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library is planned with. Adaptive execution re-plans joins at run
# time: it turns a shuffle join into a broadcast only when the measured side is small, coalesces
# small shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Page bodies go to Python in Arrow batches. Web pages run to hundreds of kilobytes, so the
    # default of 10,000 rows per batch could hold gigabytes in one Python worker; a few hundred
    # pages per batch, together with the byte cap, keep a batch in the tens of megabytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.ui.enabled": "false",
}


def build_session(app: str = "offerlens", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the submit settings apply.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, sink output and checkpoints go below it so that every executor sees them and
    they survive the loss of an executor. On a cluster the setting is required. Only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="offerlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder so later stages do not recompute its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """Use the whole cluster for per-row work on a small scan.

    A scan yields one partition per file split, so a table stored as a few small files leaves
    most cores idle, and work that multiplies rows (one catalog row per shop) or runs Python stays
    in those few tasks. Only then are rows redistributed, round robin, so no key can skew them; a
    scan that already has enough partitions is left alone, so large inputs are never shuffled here.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
