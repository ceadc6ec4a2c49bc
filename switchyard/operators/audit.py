"""Audit figures and call-volume aggregates over cleaned call rows.

Inputs are frames produced by :mod:`switchyard.operators.calls`: ``tagged``
frames carry every rule column, and a ``kept`` flag separates clean rows from
removed duplicates. All figures are plain grouped aggregates, so Spark combines
them map-side before the shuffle.

Rows without a date are left out after counting, not by a filter before it:
Spark moves such a filter to the scan, where it parses each start time again,
several times over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.operators.calls import CHECK_PREFIX, DURATIONS, has_token
from switchyard.operators.ordering import running_total
from switchyard.functions.text import BLANK_NOTE
from switchyard.session import materialize

RULE_CODES = tuple(f"QT-{i:02d}" for i in range(1, 11))
AUDIT_COLUMNS = ("raw_rows", "rejected_rows", "clean_rows", "legs", "originals", "dq_rows")


def _has(token: str) -> Column:
    return F.array_contains(F.col("rules"), token)


def _has_check() -> Column:
    return F.exists(F.col("rules"), lambda t: t.startswith(CHECK_PREFIX))


def _handle(clean: DataFrame | None = None) -> Column:
    return F.coalesce(F.col("talk_s"), F.lit(0)) + F.coalesce(F.col("hold_s"), F.lit(0)) + F.coalesce(F.col("acw_s"), F.lit(0))


def control_totals(raw_counts: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per batch: raw, rejected, clean, leg, original and flagged rows, and
    whether raw = clean + rejected and the per-project originals add up.

    ``raw_counts`` is (batch_id, raw_rows) counted from the input itself, so the
    first test compares the outputs with the input rather than with itself.
    """
    by_project = (
        clean.groupBy("batch_id", "project")
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if(F.col("is_transfer")).alias("legs"),
            F.count_if(~F.col("is_transfer")).alias("originals"),
            F.count_if(_has_check()).alias("dq_rows"),
        )
    )
    batch = by_project.groupBy("batch_id").agg(
        F.sum("clean_rows").alias("clean_rows"), F.sum("legs").alias("legs"), F.sum("dq_rows").alias("dq_rows"),
        (F.sum("clean_rows") - F.sum("legs")).alias("originals"), F.sum("originals").alias("_proj"),
    )
    rej = rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected_rows"))
    out = raw_counts.join(batch, "batch_id", "left").join(rej, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "batch_id", *[F.coalesce(F.col(c), zero).alias(c) for c in AUDIT_COLUMNS], F.coalesce("_proj", zero).alias("_proj")
    )
    return out.select(
        "batch_id",
        *AUDIT_COLUMNS,
        ((F.col("raw_rows") == F.col("clean_rows") + F.col("rejected_rows")) & (F.col("_proj") == F.col("originals"))).alias("passed"),
    )


def batch_summary(totals: DataFrame) -> DataFrame:
    """One row per batch plus a grand-total row (batch_id null)."""
    per_batch = totals.select("batch_id", F.lit(False).alias("is_total"), *AUDIT_COLUMNS, "passed")
    grand = totals.agg(
        *[F.sum(c).cast("bigint").alias(c) for c in AUDIT_COLUMNS], F.bool_and("passed").alias("passed")
    ).select(F.lit(None).cast("string").alias("batch_id"), F.lit(True).alias("is_total"), *AUDIT_COLUMNS, "passed")
    return per_batch.unionByName(grand)


def rule_hit_counts(clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows hit by each of the ten rules per batch, zeros included. A row counts
    once per rule however many of its sub-tokens fired; QT-01 counts removed rows."""
    hits = {c: _has(c) for c in ("QT-02", "QT-03", "QT-04", "QT-05", "QT-06", "QT-07", "QT-10")}
    hits["QT-08"] = _has("QT-08:DINH_DANG") | _has("QT-08:NOI_DE_XUAT") | _has("QT-08:NGOAI_DS")
    hits["QT-09"] = _has("QT-09:HOP_LE") | _has("QT-09:GAN_CO")
    codes = [c for c in RULE_CODES if c != "QT-01"]
    wide = clean.groupBy("batch_id").agg(*[F.count_if(hits[c]).alias(c.replace("-", "_")) for c in codes])
    rej = rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("QT_01"))
    wide = wide.join(rej, "batch_id", "left").withColumn("QT_01", F.coalesce("QT_01", F.lit(0).cast("bigint")))
    return wide.unpivot("batch_id", [c.replace("-", "_") for c in RULE_CODES], "rule", "n_rows").select(
        "batch_id", F.regexp_replace("rule", "_", "-").alias("rule"), "n_rows"
    )


def rule_breakdowns(clean_tagged: DataFrame, rejected: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The detail figures behind each rule, as a long table
    (batch_id, rule, dimension, value, n); zero counts are omitted."""

    def item(cond: Column, rule: str, dim: str | Column, value: str | Column = ""):
        d = dim if isinstance(dim, Column) else F.lit(dim)
        v = value if isinstance(value, Column) else F.lit(value)
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), d.alias("dimension"), v.alias("value")))

    utc_date = F.to_date(F.timestamp_add("HOUR", F.lit(-rules.utc_offset_hours), F.col("local_ts")))
    items = [
        item(F.col("is_utc") & (utc_date != F.col("call_date")), "QT-02", "date_change"),
        item(F.col("is_transfer"), "QT-03", "project", F.col("project")),
        item(F.col("zero_talk"), "QT-04", "direction", F.col("direction")),
        *[item(F.coalesce(F.col(f"{d}_raw") < 0, F.lit(False)), "QT-05", "column", d) for d in DURATIONS],
        item(F.col("early"), "QT-07", "early"),
        item(F.col("crosses_midnight"), "QT-07", "crossing"),
        *[item(has_token(f"QT-08:{t}"), "QT-08", t) for t in ("DINH_DANG", "NOI_DE_XUAT", "NGOAI_DS")],
        item(has_token("QT-08:NOI_DE_XUAT") | has_token("QT-08:NGOAI_DS"), "QT-08", "agent", F.col("agent_id")),
        item(has_token("QT-09:HOP_LE"), "QT-09", "HOP_LE"),
        item(has_token("QT-09:GAN_CO"), "QT-09", "GAN_CO"),
        item(F.col("closed_day"), "QT-10", "closed_day"),
        item(F.col("stuck"), "QT-06", "longest_talk"),
    ]
    counted = (
        clean_tagged.select("batch_id", "talk_s_raw", F.explode(F.array_compact(F.array(*items))).alias("i"))
        .groupBy("batch_id", "i.rule", "i.dimension", "i.value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("talk_s_raw").alias("longest"))
        .select("batch_id", "rule", "dimension", "value",
                F.when(F.col("dimension") == "longest_talk", F.col("longest")).otherwise(F.col("n")).alias("n"))
    )
    conflicts = (
        rejected.filter(F.col("conflict"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("batch_id", F.lit("QT-01").alias("rule"), F.lit("conflicts").alias("dimension"), F.lit("").alias("value"), "n")
    )
    return counted.unionByName(conflicts).filter(F.col("n") != 0)


def unruled_examples(clean_tagged: DataFrame, k: int = 3) -> DataFrame:
    """Per batch and fired check: its row count and the first ``k`` call IDs in
    file order. ``row_number() <= k`` lets Spark keep only ``k`` rows per group
    in each map task before the shuffle. The fired checks, a few narrow rows, are
    written once, so that the calls are not cleaned again for the examples."""
    checks = F.transform(
        F.filter("rules", lambda t: t.startswith(CHECK_PREFIX)), lambda t: F.substring(t, len(CHECK_PREFIX) + 1, 1 << 20)
    )
    fired = materialize(clean_tagged.select("batch_id", "src_row", "call_id", F.explode(checks).alias("check_name")))
    counts = fired.groupBy("batch_id", "check_name").agg(F.count(F.lit(1)).alias("n_rows"))
    first = Window.partitionBy("batch_id", "check_name").orderBy("src_row")
    examples = (
        fired.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") <= k)
        .groupBy("batch_id", "check_name")
        .agg(F.sort_array(F.collect_list(F.struct("src_row", "call_id"))).alias("_ex"))
        .select("batch_id", "check_name", F.transform("_ex", lambda x: x["call_id"]).alias("examples"))
    )
    return counts.join(examples, ["batch_id", "check_name"], "inner").select("batch_id", "check_name", "n_rows", "examples")


def originals_by_project(clean: DataFrame) -> DataFrame:
    return clean.filter(~F.col("is_transfer")).groupBy("batch_id", "project").agg(F.count(F.lit(1)).alias("originals"))


def site_of(batch_id: Column) -> Column:
    """The site of a batch: the text before its first underscore."""
    return F.substring_index(batch_id, "_", 1)


def reconcile_switch_totals(clean: DataFrame, switch_totals: DataFrame) -> DataFrame:
    """Deduplicated rows (legs included) per site, calendar date and project
    against the switch's own count; missing sides stay null."""
    ours = (
        clean.groupBy(site_of(F.col("batch_id")).alias("site"), "call_date", "project")
        .agg(F.count("call_date").alias("clean_rows"), F.count_if("is_transfer").alias("legs"))
        .filter("clean_rows > 0")
    )
    theirs = switch_totals.groupBy("site", "call_date", "project").agg(F.sum("total_calls").alias("switch_calls"))
    return ours.join(theirs, ["site", "call_date", "project"], "full_outer").select(
        "site", "call_date", "project", "clean_rows", "legs", "switch_calls",
        (F.col("clean_rows") - F.col("switch_calls")).alias("diff"),
    )


def hourly_call_volume(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (
        clean.filter(~F.col("is_transfer"))
        .groupBy("call_date", "call_hour", "project")
        .agg(
            F.count("call_date").alias("originals"),
            F.count_if(F.col("status") == rules.answered_status).alias("inbound_answered"),
        )
        .filter("originals > 0")
    )


def agent_call_volume(clean: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Original calls and handle time per normalised extension and shift date, and per column of ``by``.
    The shared seat is one hot key; partial aggregation absorbs it."""
    return (
        clean.filter(~F.col("is_transfer") & (F.col("agent_id") != ""))
        # The employee is fixed by the extension, so grouping on it too keeps a
        # hash aggregate (a string max would force a sort-based one).
        .groupBy(*by, "shift_date", "agent_id", "employee_id")
        .agg(
            F.count("shift_date").alias("originals"),
            F.count_if(F.col("status").isin(*rules.connected_statuses)).alias("connected"),
            F.coalesce(F.sum(F.when(F.col("aht_eligible"), _handle())), F.lit(0)).cast("bigint").alias("handle_s"),
        )
        .filter("originals > 0")
    )


def outcome_distribution(tagged_outcomes: DataFrame, total_rows: int) -> DataFrame:
    """Rows per (status, level-2 outcome, unmapped) before deduplication."""
    return (
        tagged_outcomes.groupBy("status", "outcome_l2", "unmapped")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("share", F.col("n_rows") / F.lit(float(total_rows)))
    )


def contact_funnel(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    contact = (F.col("status") == rules.contact_status) & ~_has("QT-04")
    return (
        clean.filter(~F.col("is_transfer"))
        .groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("originals"),
            F.count_if(contact).alias("contacts"),
            F.count_if(contact & (F.col("outcome_l2") == rules.success_outcome)).alias("successes"),
            F.count_if(F.col("direction") == rules.inbound_direction).alias("queued"),
            F.count_if(F.col("status") == rules.answered_status).alias("answered"),
        )
        .withColumn("close_rate", F.try_divide(F.col("successes").cast("double"), F.col("contacts")))
        .withColumn("answer_rate", F.try_divide(F.col("answered").cast("double"), F.col("queued")))
    )


def note_frequency(notes: DataFrame) -> DataFrame:
    """Distinct note keys by descending count, blank shown as ``(trống)``.
    ``notes`` has a ``note_key`` column; positions are numbered without a
    global single-task window."""
    counts = notes.groupBy(
        F.when(F.col("note_key") == "", F.lit(BLANK_NOTE)).otherwise(F.col("note_key")).alias("note")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    numbered = running_total(counts, [], [F.col("n_rows").desc(), F.col("note").asc()], None, "position")
    return numbered.select("note", "n_rows", F.col("position").cast("int"))


def identity_coverage(call_log: DataFrame, agent_events: DataFrame, extension_map: DataFrame, badge_scans: DataFrame) -> DataFrame:
    """Per raw agent spelling: canonical extension, employee, link and row counts."""
    from switchyard.functions.text import canonical_code, nz

    calls = call_log.groupBy(nz("agent_raw").alias("spelling")).agg(F.count(F.lit(1)).alias("calls"))
    states = agent_events.groupBy(nz("agent_id").alias("spelling")).agg(F.count(F.lit(1)).alias("state_events"))
    spellings = calls.join(states, "spelling", "full_outer").withColumn("agent_id", canonical_code("spelling"))
    ext = extension_map.select(F.col("agent_id").alias("_map_agent"), "employee_id", "link_status")
    scans = badge_scans.groupBy(F.col("employee_id").alias("_scan_emp")).agg(F.count(F.lit(1)).alias("_scans"))
    out = spellings.join(ext, F.col("agent_id") == F.col("_map_agent"), "left").join(
        scans, F.col("employee_id") == F.col("_scan_emp"), "left"
    )
    return out.select(
        "spelling", "agent_id", "employee_id", "link_status",
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("state_events", F.lit(0)).cast("bigint").alias("state_events"),
        F.when(F.col("spelling") == F.col("agent_id"), F.coalesce("_scans", F.lit(0))).cast("bigint").alias("scans"),
    )


def broken_transfers(clean_tagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legs whose parent is missing from the file or not noted as a transfer.

    Legs are few, so they are matched to their parents with an inner join that
    lets the planner build on the leg side, then re-attached to every leg."""
    from switchyard.functions.text import strip_ws

    legs = clean_tagged.filter(F.col("is_transfer")).select(
        "batch_id", "src_row", "call_id", strip_ws(F.col("parent_call_id")).alias("parent_call_id")
    )
    parents = clean_tagged.select("batch_id", F.col("call_id").alias("parent_call_id"), F.col("note_key").alias("_parent_note"))
    found = legs.join(parents, ["batch_id", "parent_call_id"], "inner").groupBy("batch_id", "src_row").agg(
        F.bool_or(F.col("_parent_note") == rules.transfer_note).alias("_noted")
    )
    return (
        legs.join(found, ["batch_id", "src_row"], "left")
        .withColumn(
            "reason",
            F.when(F.col("_noted").isNull(), F.lit("missing_parent")).when(~F.col("_noted"), F.lit("parent_not_transfer")),
        )
        .filter(F.col("reason").isNotNull())
        .select("batch_id", "src_row", "call_id", "parent_call_id", "reason")
    )


def calls_outside_period(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    start, end = F.lit(rules.period_start), F.lit(rules.period_end)
    d = F.col("call_date")
    allowed_morning = (d == F.date_add(end, 1)) & (F.col("shift_date") == end)
    return clean.filter(d.isNotNull() & ((d < start) | (d > end)) & ~allowed_morning).select(
        "batch_id", "src_row", "call_id", "local_ts", "call_date", "shift_date"
    )


def daily_project_slice(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    orig = ~F.col("is_transfer")
    return (
        clean.groupBy("call_date", "project")
        .agg(
            F.count("call_date").alias("_dated"),
            F.count_if(orig).alias("originals"),
            F.count_if(orig & (F.col("direction") == rules.inbound_direction)).alias("queued"),
            F.count_if(orig & (F.col("status") == rules.answered_status)).alias("answered"),
            F.count_if("aht_eligible").alias("aht_rows"),
            F.sum(F.when(F.col("aht_eligible"), _handle())).alias("_aht_sum"),
        )
        .filter("_dated > 0")
        .select(
            "call_date", "project", "originals", "queued", "answered",
            F.try_divide(F.col("answered").cast("double"), F.col("queued")).alias("answer_rate"),
            "aht_rows",
            F.try_divide(F.col("_aht_sum").cast("double"), F.col("aht_rows")).alias("aht_s"),
        )
    )
