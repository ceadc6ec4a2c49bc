"""The call-log cleaning job and its daily date-range run.

:class:`CallCleaning` composes the cleaning steps for one run over one call
log, loading and validating the lookups once. :func:`run_cleaning` writes the
three outputs — clean rows, removed rows and audit tables — partitioned by
batch, replacing each processed batch's earlier output.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.operators import audit
from switchyard.operators.calls import (
    CALL_LOG_COLUMNS,
    CLEAN_COLUMNS,
    Deduplication,
    project_clean,
    raw_calls,
    tag_calls,
    text_keys,
    with_text_keys,
)
from switchyard.session import materialize
from switchyard.sources.files import days_without_file, export_files, read_batches, require_columns
from switchyard.sources.lookups import Lookups, broadcast_if_small, load_lookups
from switchyard.sources.tables import Tables

CLEAN_SCHEMA = (
    "batch_id string, src_row bigint, call_id string, local_ts timestamp_ntz, call_date date, call_hour int, "
    "direction string, project string, agent_id string, employee_id string, status string, outcome_l1 string, "
    "outcome_l2 string, talk_s bigint, hold_s bigint, acw_s bigint, wait_s bigint, is_transfer boolean, "
    "is_stuck boolean, aht_eligible boolean, rules array<string>, shift_date date"
)
REJECTED_COLUMNS = ("batch_id", "src_row", *CALL_LOG_COLUMNS)
# Most batches (files) of one run listed by name; beyond this the run's batches
# are matched by a semi-join instead.
BATCH_LIST_LIMIT = 100_000
REJECTED_SCHEMA = "src_row bigint, " + ", ".join(f"{c} string" for c in CALL_LOG_COLUMNS) + ", batch_id string"


class CallCleaning:
    """The cleaning steps over one call log, sharing one set of lookups."""

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES, lookups: Lookups | None = None,
                 call_log: DataFrame | None = None):
        self.tables = tables
        self.rules = rules
        self._lookups = lookups
        self.source = require_columns(tables["call_log"] if call_log is None else call_log)
        self.raw = raw_calls(self.source)

    @cached_property
    def lookups(self) -> Lookups:
        """Validated lookups, loaded on first use (deduplication needs none)."""
        return self._lookups or load_lookups(self.tables)

    @cached_property
    def dedup(self) -> Deduplication:
        return Deduplication(self.source)

    def tagged_all(self) -> DataFrame:
        """Every raw row with every rule column, before deduplication."""
        return tag_calls(self.raw, self.lookups, self.rules)

    def kept(self) -> DataFrame:
        """The rows left by deduplication, nulls read as ``""``."""
        return raw_calls(self.dedup.kept())

    def clean_tagged(self) -> DataFrame:
        """Kept rows with every rule column."""
        return tag_calls(self.kept(), self.lookups, self.rules)

    def clean(self, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
        return project_clean(self.clean_tagged(), columns)

    def clean_by_text(self, columns: tuple[str, ...]) -> DataFrame:
        """``columns`` of the clean rows, with extensions and notes normalised once per different text
        instead of in each row. For few columns: with every rule, the loop over the rows would
        become too large for the JVM to compile."""
        rows = with_text_keys(self.kept(), text_keys(self.raw))
        return project_clean(tag_calls(rows, self.lookups, self.rules), columns)

    def rejected(self) -> DataFrame:
        """The removed rows with their values as they came, compared with the kept ones."""
        return self.dedup.rejected()

    def removed(self) -> DataFrame:
        """The removed rows alone, for outputs that don't ask how they differ from the kept ones."""
        return self.dedup.removed()

    def raw_counts(self) -> DataFrame:
        return self.raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))


def _write_partitions(df: DataFrame, path: str, by: str = "batch_id") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))


def run_cleaning(spark: SparkSession, tables: Tables, out_dir: str, rules: Rules = DEFAULT_RULES,
                 call_log: DataFrame | None = None, lookups: Lookups | None = None) -> dict[str, str]:
    """Clean a call log and write its outputs under ``out_dir``.

    ``clean/`` and ``rejected/`` hold rows per ``batch_id`` partition;
    ``audit/control_totals``, ``audit/rule_hit_counts`` and
    ``audit/unruled_examples`` carry the rule version. Each processed batch's
    partitions are replaced; a batch that now has no removed rows gets an empty
    ``rejected`` partition, so stale rows of an earlier run cannot survive.
    The audit tables are computed from the written outputs, not recomputed from
    the input. Fails before writing anything when a lookup repeats a key or a
    required column is missing. The input is only read.
    """
    job = CallCleaning(tables, rules, lookups, call_log)
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("clean", "rejected", "audit/control_totals",
                                                        "audit/rule_hit_counts", "audit/unruled_examples")}
    _write_partitions(job.clean(), paths["clean"])
    rejected = job.removed().select(*REJECTED_COLUMNS)
    _write_partitions(rejected, paths["rejected"])
    # Counted once: the totals need the counts, everything below the batches.
    raw_counts = materialize(job.raw_counts())
    batch_df = raw_counts.select("batch_id")
    listed = [r[0] for r in batch_df.limit(BATCH_LIST_LIMIT + 1).collect()]
    if len(listed) <= BATCH_LIST_LIMIT:
        # A bounded list prunes the partitions read back below.
        def in_run(df: DataFrame) -> DataFrame:
            return df.filter(F.col("batch_id").isin(*listed))
    else:
        # Very many files: keep the run's batches a DataFrame and semi-join.
        side = broadcast_if_small(batch_df)

        def in_run(df: DataFrame) -> DataFrame:
            return df.join(side, "batch_id", "left_semi")
    written = spark.read.schema(REJECTED_SCHEMA).parquet(paths["rejected"])
    stale = in_run(written.select("batch_id").distinct()).join(job.dedup.groups.select("batch_id").distinct(), "batch_id", "left_anti")
    # Batches of this run that now have no removed rows but kept old ones:
    # usually none, and at most one row per such batch reaches Spark's driver.
    for row in stale.collect():
        spark.createDataFrame([], written.drop("batch_id").schema).write.mode("overwrite").parquet(
            f"{paths['rejected']}/batch_id={row[0]}"
        )
    rejected = in_run(spark.read.schema(REJECTED_SCHEMA).parquet(paths["rejected"]))
    clean_in_run = in_run(spark.read.schema(CLEAN_SCHEMA).parquet(paths["clean"]))
    version = F.lit(rules.version).alias("rule_version")
    totals = audit.control_totals(raw_counts, clean_in_run, rejected)
    _write_partitions(totals.select("*", version), paths["audit/control_totals"])
    _write_partitions(audit.rule_hit_counts(clean_in_run, rejected).select("*", version), paths["audit/rule_hit_counts"])
    _write_partitions(audit.unruled_examples(clean_in_run).select("*", version), paths["audit/unruled_examples"])
    return paths


def run_export_cleaning(spark: SparkSession, landing: str, tables: Tables, out_dir: str, start: dt.date | None = None,
                        end: dt.date | None = None, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Clean the export files in ``landing`` of an inclusive date range (default: all of them).

    Writes the outputs of :func:`run_cleaning` and ``audit/missing_days``, each
    site's dates in the range without a file; such a date stops nothing. The
    files are parsed once, and only read. Fails before writing anything when
    a file lacks required columns or the range is reversed.
    """
    files = export_files(spark, landing)
    first, last = files.agg(F.min("run_date"), F.max("run_date")).first()
    start, end = start or first, end or last
    if start is None:
        raise FileNotFoundError(f"no call-log export files in {landing}")
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    # One path per file and day, as Spark's own reader lists them.
    paths = [r.path for r in files.where(F.col("run_date").between(start, end)).select("path").collect()]
    if not paths:
        raise FileNotFoundError(f"no call-log export files from {start} to {end} in {landing}")
    written = run_cleaning(spark, tables, out_dir, rules, call_log=materialize(read_batches(spark, paths)))
    written["audit/missing_days"] = f"{out_dir.rstrip('/')}/audit/missing_days"
    days_without_file(files, start, end).write.mode("overwrite").parquet(written["audit/missing_days"])
    return written


def run_days(spark: SparkSession, tables: Tables, out_dir: str, start: dt.date, end: dt.date,
             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean an inclusive date range of daily batches and grade each site-day.

    Code 2 (missing) when a site has no rows for the day, 1 (mismatch) when its
    control totals do not pass, else 0 with status warning when a clean row
    carries a check token, or ok. ``run_code`` is the worst code of the run. The
    status table is written to ``audit/run_status``. A reversed range fails.
    """
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    call_log = tables["call_log"]
    sites = sorted(r[0] for r in call_log.select(audit.site_of(F.col("batch_id")).alias("s")).distinct().collect())
    days = [start + dt.timedelta(d) for d in range((end - start).days + 1)]
    wanted = [f"{s}_{d.isoformat()}" for s in sites for d in days]
    lookups = load_lookups(tables)
    in_range = call_log.filter(F.col("batch_id").isin(*wanted))
    paths = run_cleaning(spark, tables, out_dir, rules, call_log=in_range, lookups=lookups)
    # Totals of an earlier run into this folder do not speak for a batch that is gone.
    totals = spark.read.parquet(paths["audit/control_totals"]).join(in_range.select("batch_id").distinct(), "batch_id", "left_semi")
    grid = spark.createDataFrame([(s, d, f"{s}_{d.isoformat()}") for s in sites for d in days],
                                 "site string, run_date date, batch_id string")
    status = grid.join(totals, "batch_id", "left")
    code = (
        F.when(F.col("raw_rows").isNull() | (F.col("raw_rows") == 0), F.lit(2))
        .when(~F.col("passed"), F.lit(1))
        .otherwise(F.lit(0))
    )
    label = (
        F.when(F.col("code") == 2, F.lit("missing"))
        .when(F.col("code") == 1, F.lit("mismatch"))
        .when(F.col("dq_rows") > 0, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    zero = F.lit(0).cast("bigint")
    out = status.withColumn("code", code.cast("int")).select(
        "site", "run_date", label.alias("status"), "code",
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("rejected_rows", zero).alias("rejected_rows"),
    )
    # One row per site-day of the run: a bounded table, so one window suffices.
    out = out.withColumn("run_code", F.max("code").over(Window.partitionBy()))
    _write_partitions(out.withColumn("rule_version", F.lit(rules.version)), f"{out_dir.rstrip('/')}/audit/run_status", "run_date")
    return out
