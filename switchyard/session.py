"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "switchyard") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is pinned so that no result depends on the
    machine's zone (all timestamps in the data are zone-less wall time).
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written outputs and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. A single-machine session without that setting
    gets a fresh temporary folder, which is then recorded as its checkpoint
    folder; a cluster session without it is an error, because a machine-local
    folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    current = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="switchyard-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into a fresh Parquet table under the shared work
    folder and continue from that table. Lineage is cut, later steps neither
    recompute nor re-plan it, and a lost executor loses nothing. (A plain
    ``checkpoint()`` would compute an unpersisted frame twice.)"""
    path = fresh_output_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
