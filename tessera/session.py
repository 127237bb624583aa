"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.tessera.output.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution is on so that small aggregates are broadcast only after
    their real size is known, skewed join partitions are split, and shuffle
    partitions are coalesced.  The session time zone is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; jobs write checkpoints and outputs there")
        conf_dir = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's deliverables.

    ``spark.tessera.output.dir`` names it when set; otherwise it sits beside the
    session's checkpoints (Spark adds a per-application folder under
    ``spark.checkpoint.dir``, so its parent is the shared root).
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        ckpt = ensure_checkpoint_dir(spark).rstrip("/")
        root = ckpt.rsplit("/", 1)[0] + "/tessera-out"
    return "/".join([root.rstrip("/"), *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the deliverables of one run of ``job``.

    Results are read lazily from what a run wrote, so a later run must not
    replace it.
    """
    return work_dir(spark, job, f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where a result feeds several later stages, or where it holds
    non-deterministic ids that must not be recomputed after an executor
    loss.  The written table survives the loss of any executor, is computed
    once (an RDD checkpoint would run the plan a second time to write it) and
    gives adaptive execution real sizes and column pruning downstream.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
