"""Lookup tables used by the cleaning rules, validated and prepared for joins.

Lookups are joined to the call log with a broadcast only after their size has
been checked against a bound; beyond it the join is left to the planner, which
shuffles both sides (adaptive execution may still broadcast at run time).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import canonical_code, note_key, nz
from switchyard.sources.tables import Tables

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest lookup, in bytes as estimated by the planner from its files, that is
# shipped whole to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


class LookupKeyError(ValueError):
    """A lookup table repeats a key, so a lookup would be ambiguous."""


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    Counting stops after ``limit + 1`` rows, so the check costs little even
    when the table turns out to be large.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def planned_bytes(df: DataFrame) -> int:
    """The planner's size estimate of ``df`` (for a scan: its file sizes)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_files_small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a lookup read from files for broadcast when the planner's estimate of
    its size is within ``limit``; no job is run for the check."""
    return F.broadcast(df) if planned_bytes(df) <= limit else df


def repeated_lookup_keys(extension_map: DataFrame, outcome_codes: DataFrame) -> DataFrame:
    """Repeated normalised keys of the two keyed lookups.

    ``extension_map`` is keyed by its extension without white space,
    upper-cased; ``outcome_codes`` by the note key and the status joined with a
    vertical bar. One row per key shared by two or more rows.
    """
    ext = extension_map.select(F.lit("extension_map").alias("source_table"), canonical_code("agent_id").alias("key_value"))
    oc = outcome_codes.select(
        F.lit("outcome_codes").alias("source_table"),
        F.concat(note_key("note"), F.lit("|"), nz("status")).alias("key_value"),
    )
    return (
        ext.unionByName(oc)
        .groupBy("source_table", "key_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def hhmm_seconds(col) -> F.Column:
    """``H:MM`` or ``HH:MM`` text as seconds after midnight."""
    m = F.regexp_extract(col, r"^\s*([0-9]{1,2}):([0-9]{2})", 1)
    s = F.regexp_extract(col, r"^\s*([0-9]{1,2}):([0-9]{2})", 2)
    return F.when(m != "", m.cast("int") * 3600 + s.cast("int") * 60)


def operating_calendar(campaigns: DataFrame) -> DataFrame:
    """Opening second, closing second and open weekdays per campaign.

    The first ``H:MM–H:MM`` range of the hours text gives the times (en dash or
    hyphen); the first ``Tn–Tm`` range gives the weekdays, Monday = 0, with
    ``CN`` for Sunday. No day range means every day; no time range means the
    campaign is unrestricted and all three values are null.
    """
    t = r"([0-9]{1,2}):([0-9]{2})\s*[–-]\s*([0-9]{1,2}):([0-9]{2})"
    d = r"T([2-7])\s*[–-]\s*(T[2-7]|CN)"
    h = F.col("hours_text")
    has_time = h.rlike(t)
    open_s = F.regexp_extract(h, t, 1).cast("int") * 3600 + F.regexp_extract(h, t, 2).cast("int") * 60
    close_s = F.regexp_extract(h, t, 3).cast("int") * 3600 + F.regexp_extract(h, t, 4).cast("int") * 60
    first_day = F.regexp_extract(h, d, 1).cast("int") - 2
    last_txt = F.regexp_extract(h, d, 2)
    last_day = F.when(last_txt == "CN", F.lit(6)).otherwise(F.substring(last_txt, 2, 1).cast("int") - 2)
    days = F.when(h.rlike(d), F.sequence(first_day, last_day)).otherwise(F.sequence(F.lit(0), F.lit(6)))
    return campaigns.select(
        "project",
        F.when(has_time, open_s).cast("int").alias("open_s"),
        F.when(has_time, close_s).cast("int").alias("close_s"),
        F.when(has_time, days).cast("array<int>").alias("days"),
    )


@dataclass(frozen=True)
class Lookups:
    """Lookup tables prepared for the cleaning joins, with prefixed column names."""

    extensions: DataFrame   # map_agent_id, map_employee_id, map_link_status
    outcomes: DataFrame     # oc_note_key, oc_status, oc_outcome_l2
    directions: DataFrame   # dir_direction, dir_queue, dir_project, dir_statuses
    projects: DataFrame     # prj_project, open_s, close_s, days
    night_cutoff_s: int | None


def night_cutoff_seconds(work_shifts: DataFrame) -> int | None:
    """The latest end time of the overnight shifts, in seconds; None without any."""
    row = work_shifts.filter(F.col("overnight") == "yes").agg(F.max(hhmm_seconds(F.col("end"))).alias("c")).first()
    return None if row is None or row["c"] is None else int(row["c"])


def _cutoff_row(work_shifts: DataFrame) -> DataFrame:
    return work_shifts.filter(F.col("overnight") == "yes").agg(
        F.lit("work_shifts").alias("source_table"),
        F.max(hhmm_seconds(F.col("end"))).cast("string").alias("key_value"),
        F.lit(-1).cast("bigint").alias("n"),
    )


KEYED = ("extension_map", "outcome_codes")


def load_lookups(tables: Tables, keyed: tuple[str, ...] = KEYED) -> Lookups:
    """Validate and prepare the lookups once per run, in a single small job.

    Fails with :class:`LookupKeyError` when a table of ``keyed`` repeats a
    normalised key; name those that the caller goes on to use.
    """
    ext, oc, camp, ws = tables["extension_map"], tables["outcome_codes"], tables["campaigns"], tables["work_shifts"]
    found = _cutoff_row(ws)
    if keyed:
        found = found.unionByName(repeated_lookup_keys(ext, oc).where(F.col("source_table").isin(*keyed)))
    rows = found.collect()
    dup = [r for r in rows if r.source_table != "work_shifts"]
    if dup:
        raise LookupKeyError(
            "repeated lookup keys: " + "; ".join(f"{r.source_table}:{r.key_value} x{r.n}" for r in dup)
        )
    cut = [r.key_value for r in rows if r.source_table == "work_shifts"]
    cutoff = int(cut[0]) if cut and cut[0] is not None else None
    extensions = broadcast_if_files_small(
        ext.select(
            F.col("agent_id").alias("map_agent_id"),
            F.col("employee_id").alias("map_employee_id"),
            F.col("link_status").alias("map_link_status"),
        )
    )
    outcomes = oc.select(
        note_key("note").alias("oc_note_key"),
        nz("status").alias("oc_status"),
        F.col("outcome_l2").alias("oc_outcome_l2"),
    )
    if "outcome_codes" in keyed:
        # Changes no row, as the keys were found to be unique. It tells Spark so, which then
        # leaves out the join, and composing every note for it, where no outcome is used.
        outcomes = outcomes.dropDuplicates(["oc_note_key", "oc_status"])
    outcomes = broadcast_if_files_small(outcomes)
    # One campaign row per direction (the first project in code order wins).
    directions = (
        camp.groupBy(F.col("direction").alias("dir_direction")).agg(
            F.min_by(F.struct("queue", "project", "statuses"), "project").alias("c")
        ).select(
            "dir_direction",
            F.col("c.queue").alias("dir_queue"),
            F.col("c.project").alias("dir_project"),
            F.col("c.statuses").alias("dir_statuses"),
        )
    )
    small_campaigns = planned_bytes(camp) <= BROADCAST_BYTE_LIMIT
    projects = operating_calendar(camp).withColumnRenamed("project", "prj_project")
    if small_campaigns:
        directions, projects = F.broadcast(directions), F.broadcast(projects)
    return Lookups(extensions, outcomes, directions, projects, cutoff)
