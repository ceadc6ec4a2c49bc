"""Access to the operational tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the business, with the columns that spread them evenly;
# when one arrives in fewer splits than the session has cores (a single row
# group, say) it is hash-partitioned on them first. Hashing, unlike round-robin,
# needs no sort to stay deterministic when a task is retried.
FACT_TABLES = {
    "call_log": ("batch_id", "src_row"),
    "agent_events": ("agent_id", "ts", "state"),
    "badge_scans": ("employee_id", "scanned_at"),
    "documents": ("doc_id",),
}

CALL_LOG_COLUMNS = (
    "call_id", "started_at", "direction", "agent_raw", "queue", "project", "customer_id",
    "wait_s", "talk_s", "hold_s", "acw_s", "status", "note", "parent_call_id",
)


class Tables:
    """Lazily opened tables under one folder: ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return spread(df, FACT_TABLES[name]) if name in FACT_TABLES else df

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session has cores
    by a hash of ``keys``, so that per-row work runs on every core. Others are
    returned as they are. Nothing is cached: each read sees the files of its time."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, *keys)
