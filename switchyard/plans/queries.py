"""Named queries over a folder of operational tables.

Each function takes a session and the folder holding ``<table>.parquet``
datasets and returns a DataFrame. Jobs that write outputs (cleaning, daily
runs, timesheets, scorecards, anonymisation) write under a fresh folder of the
session's work folder and return the written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES
from switchyard.functions.names import name_replacer
from switchyard.functions.text import note_key
from switchyard.operators import audit, compliance
from switchyard.operators.calls import (
    CHECK_PREFIX,
    has_token,
    with_agent,
    with_durations,
    with_local_time,
    with_outcome,
    with_shift_date,
    raw_calls,
)
from switchyard.plans.cleaning import CLEAN_SCHEMA, CallCleaning, run_cleaning, run_days
from switchyard.operators import agent_states as _st
from switchyard.operators import attendance as _att
from switchyard.plans.attendance import PAYROLL_SCHEMA, Attendance, run_month_close, run_timesheet
from switchyard.operators import kpi as _kpi
from switchyard.functions import pii as _pii
from switchyard.operators import privacy as _privacy
from switchyard.plans.anonymisation import TEXT_SUFFIX, release_staff, run_anonymisation, secret_of
from switchyard.session import fresh_output_dir, materialize
from switchyard.sources.files import split_lines
from switchyard.sources.lookups import load_lookups, repeated_lookup_keys
from switchyard.sources.lookups import operating_calendar as _calendar
from switchyard.sources.tables import Tables


def _cleaning(spark: SparkSession, folder: str) -> CallCleaning:
    return CallCleaning(Tables(spark, folder))


# -- cleaning steps ----------------------------------------------------------------------


def call_local_time(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_calls(Tables(spark, folder)["call_log"])
    return with_local_time(raw).select("batch_id", "src_row", "local_ts", "is_utc", "call_date", "call_hour")


def call_durations(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_calls(Tables(spark, folder)["call_log"])
    return with_durations(raw).select(
        "batch_id", "src_row",
        *[F.col(f"{d}_clamped").alias(d) for d in ("wait_s", "talk_s", "hold_s", "acw_s")],
        "bad_duration", "zero_talk", "negative", "stuck", "zero_wait", "talk_not_connected",
    )


def shift_date_assignment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    from switchyard.sources.lookups import night_cutoff_seconds

    df = with_durations(with_local_time(raw_calls(t["call_log"])))
    return with_shift_date(df, night_cutoff_seconds(t["work_shifts"])).select(
        "batch_id", "src_row", "shift_date", "early", "crosses_midnight", "qt07"
    )


def agent_resolution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return with_agent(raw_calls(t["call_log"]), load_lookups(t, ("extension_map",))).select(
        "batch_id", "src_row", "agent_id", "employee_id", "agent_tokens", "unknown_agent"
    )


def call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return with_outcome(raw_calls(t["call_log"]), load_lookups(t, ("outcome_codes",))).select(
        "batch_id", "src_row", "note_key", "outcome_l1", "outcome_l2", "unmapped"
    )


def operating_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar(Tables(spark, folder)["campaigns"])


def out_of_hours_calls(spark: SparkSession, folder: str) -> DataFrame:
    from switchyard.operators.calls import with_campaign

    df = with_campaign(with_local_time(_cleaning(spark, folder).raw), load_lookups(Tables(spark, folder), ()))
    return df.filter("qt10").select("batch_id", "src_row", "project", "local_ts", "closed_day")


def do_not_call_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound calls to customers who had asked not to be called again."""
    calls = with_local_time(_cleaning(spark, folder).kept())
    return compliance.do_not_call_breaches(calls, load_lookups(Tables(spark, folder), ("outcome_codes",)))


def data_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning(spark, folder).tagged_all().filter(F.size("checks") > 0).select(
        "batch_id", "src_row", "call_id", "checks"
    )


def call_rule_trail(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning(spark, folder).tagged_all().select("batch_id", "src_row", "call_id", "rules")


def rejected_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning(spark, folder).rejected().select("batch_id", "src_row", "call_id", "kept_src_row", "conflict")


def lookup_key_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return repeated_lookup_keys(t["extension_map"], t["outcome_codes"])


def clean_call_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job; returns the written clean rows."""
    out = fresh_output_dir(spark, "clean_call_log")
    paths = run_cleaning(spark, Tables(spark, folder), out)
    return spark.read.schema(CLEAN_SCHEMA).parquet(paths["clean"]).select(*CLEAN_SCHEMA_COLUMNS)


CLEAN_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in CLEAN_SCHEMA.split(",")]


def rows_by_rule(spark: SparkSession, folder: str, token: str = "QT-08:NGOAI_DS") -> DataFrame:
    return _cleaning(spark, folder).clean_tagged().filter(has_token(token)).select(
        "batch_id", "src_row", "call_id", "rules"
    )


# -- audits ------------------------------------------------------------------------------


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    c = _cleaning(spark, folder)
    return audit.control_totals(c.raw_counts(), c.clean(), c.removed())


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    # Written once, as the grand total would otherwise clean all calls again.
    return audit.batch_summary(materialize(control_totals(spark, folder)))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = _cleaning(spark, folder)
    return audit.rule_hit_counts(c.clean(), c.removed())


def rule_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    c = _cleaning(spark, folder)
    return audit.rule_breakdowns(c.clean_tagged(), c.rejected())


def unruled_examples(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unruled_examples(_cleaning(spark, folder).clean())


def originals_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return audit.originals_by_project(_cleaning(spark, folder).clean())


def reconcile_switch_totals(spark: SparkSession, folder: str) -> DataFrame:
    c = _cleaning(spark, folder)
    return audit.reconcile_switch_totals(c.clean(), c.tables["switch_totals"])


def hourly_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    return audit.hourly_call_volume(_cleaning(spark, folder).clean())


def agent_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    return audit.agent_call_volume(_cleaning(spark, folder).clean())


def outcome_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    call_log = t["call_log"]
    return audit.outcome_distribution(with_outcome(raw_calls(call_log), load_lookups(t, ("outcome_codes",))), call_log.count())


def contact_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return audit.contact_funnel(_cleaning(spark, folder).clean())


def note_frequency(spark: SparkSession, folder: str) -> DataFrame:
    call_log = Tables(spark, folder)["call_log"]
    return audit.note_frequency(call_log.select(note_key("note").alias("note_key")))


def identity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audit.identity_coverage(t["call_log"], t["agent_events"], t["extension_map"], t["badge_scans"])


def broken_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.broken_transfers(_cleaning(spark, folder).clean_tagged())


def calls_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    return audit.calls_outside_period(_cleaning(spark, folder).clean())


def daily_project_slice(spark: SparkSession, folder: str) -> DataFrame:
    return audit.daily_project_slice(_cleaning(spark, folder).clean())


def daily_cleaning_run(spark: SparkSession, folder: str, start: dt.date = dt.date(2026, 3, 29),
                       end: dt.date | None = None) -> DataFrame:
    """Clean the batches of an inclusive date range (default: the 29th, the day
    before a run on the 30th) and grade each site-day."""
    out = fresh_output_dir(spark, "daily_cleaning_run")
    run_days(spark, Tables(spark, folder), out, start, end or start)
    return spark.read.parquet(f"{out}/audit/run_status").select(
        "site", "run_date", "status", "code", "raw_rows", "clean_rows", "rejected_rows", "run_code"
    )


# -- attendance and agent states ---------------------------------------------------------



def _attendance(spark: SparkSession, folder: str) -> Attendance:
    return Attendance(Tables(spark, folder))


def shift_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).windows


def collapse_double_scans(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).clusters


def match_scans_to_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).matched


def presence_per_shift(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).presence


def leave_adjusted_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).leave


def lateness_penalties(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).lateness


def missing_scan_allowance(spark: SparkSession, folder: str) -> DataFrame:
    return _att.missing_scans(_attendance(spark, folder).matched)


def overtime_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).overtime()


def attendance_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """The whole attendance job; returns the written timesheet."""
    path = run_timesheet(spark, Tables(spark, folder), fresh_output_dir(spark, "attendance_timesheet"))
    return spark.read.parquet(path).select(
        "employee_id", "shift_date", "shift_code", "status", "presence_min", "deduct_min", "credit_days"
    )


def payroll_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """The month-end payroll job; returns the written sheets."""
    path = run_month_close(spark, Tables(spark, folder), fresh_output_dir(spark, "payroll_month_close"))
    columns = [c.split()[0] for c in PAYROLL_SCHEMA.split(",")]
    return spark.read.schema(PAYROLL_SCHEMA).parquet(path).select(*columns)


def attendance_bonus_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _att.bonus_eligibility(a.windows, a.lateness)


def invalid_scans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _att.invalid_scans(t["badge_scans"], t["staff"])


def state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).intervals.drop("_rank")


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).sessions


def login_time_in_shift(spark: SparkSession, folder: str) -> DataFrame:
    return _attendance(spark, folder).login_in_shift


def invalid_state_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _st.invalid_state_events(t["agent_events"], t["extension_map"])


def unbalanced_sessions(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _st.unbalanced_sessions(a.windows, a.tables["extension_map"], a.intervals)


def calls_outside_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Calls that an extension handled while its agent was not logged in."""
    calls = with_local_time(_cleaning(spark, folder).kept())
    return compliance.calls_outside_sessions(calls, _attendance(spark, folder).sessions)


def state_time_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _st.state_time_totals(_attendance(spark, folder).intervals)


def events_outside_shifts(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _st.events_outside_shifts(a.windows, a.tables["extension_map"], a.intervals)


# -- KPIs --------------------------------------------------------------------------------


def kpi_total_calls(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi.total_calls(_cleaning(spark, folder).clean())


def kpi_answer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi.answer_rate(_cleaning(spark, folder).clean())


def kpi_close_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _kpi.close_rate(CallCleaning(t).clean(_kpi.CALL_COLUMNS), t["staff"])


def kpi_aht(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi.aht(_cleaning(spark, folder).clean())


def kpi_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.shrinkage(a.windows, a.login_in_shift, a.tables["staff"])


def kpi_adherence(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.adherence(a.windows, a.login_in_shift, a.leave, a.tables["staff"])


def kpi_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.late_arrivals(a.windows, a.lateness, a.tables["staff"])


def kpi_unexcused_absence(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.unexcused_absence(a.windows, a.matched, a.login_in_shift, a.tables["leave_requests"], a.tables["staff"])


def kpi_overtime_hours(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.overtime_hours(a.overtime(), a.tables["staff"])


def kpi_presence_gap(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.presence_gap(a.presence, a.login_in_shift)


def kpi_wasted_hours(spark: SparkSession, folder: str) -> DataFrame:
    a = _attendance(spark, folder)
    return _kpi.wasted_hours(a.presence, a.login_in_shift, a.tables["staff"])


# -- privacy -----------------------------------------------------------------------------



def _staff_names(t: Tables) -> tuple[DataFrame, DataFrame]:
    staff = t["staff"]
    aliases = _privacy.alias_map(staff)
    return aliases, _privacy.known_names(staff, aliases)


def scrub_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = Tables(spark, folder)["documents"]
    return _privacy.scrub_texts(docs, "text", None, "text_out").select("doc_id", "text_out", "hits")


def scrub_call_notes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, names = _staff_names(t)
    calls = t["call_log"].select("batch_id", "src_row", "note")
    return _privacy.scrub_texts(calls, "note", names, "note_out").select("batch_id", "src_row", "note_out", "hits")


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files, with known names and personal data replaced."""
    t = Tables(spark, folder)
    _, names = _staff_names(t)
    lines = split_lines(t["text_files"].where(F.col("file_name").rlike(TEXT_SUFFIX)))
    return _privacy.scrub_texts(lines, "text", names, "line_out").select(
        "file_name", "line_no", "line_out", F.col("hits_NAME").alias("names_replaced"), "hits")


def pii_scan_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, names = _staff_names(t)
    calls = _privacy.scrub_texts(t["call_log"].select("note"), "note", names, "note_out")
    dets = _privacy.profile_and_hits_detectors()
    sums = calls.agg(*[F.coalesce(F.sum(f"hits_{d}"), F.lit(0)).cast("bigint").alias(d) for d in dets])
    return sums.unpivot([], list(dets), "detector", "hits")


def tokenize_ids(spark: SparkSession, folder: str) -> DataFrame:
    staff = Tables(spark, folder)["staff"]
    secret = secret_of(spark)
    return staff.select(
        "employee_id",
        _pii.token(F.col("employee_id"), secret, "NV").alias("employee_token"),
        _pii.token(F.col("agent_id"), secret, "EXT").alias("agent_token"),
    )


def pseudonymize_names(spark: SparkSession, folder: str) -> DataFrame:
    staff = Tables(spark, folder)["staff"]
    return _privacy.pseudonymize(staff, _privacy.alias_map(staff)).select("employee_id", "full_name", "alias")


def alias_map_update(spark: SparkSession, folder: str, saved_before: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Save a map of the staff hired before ``saved_before``, then merge all
    staff into it; both maps are written before use."""
    staff = Tables(spark, folder)["staff"]
    out = fresh_output_dir(spark, "alias_map_update")
    _privacy.alias_map(staff.filter(F.col("hire_date") < F.lit(saved_before))).write.parquet(f"{out}/saved")
    saved = spark.read.parquet(f"{out}/saved")
    _privacy.update_alias_map(saved, staff).write.parquet(f"{out}/updated")
    return spark.read.parquet(f"{out}/updated").select("prefix", "key", "alias", "spelling", "is_new")


def mask_phones(spark: SparkSession, folder: str, keep_last: int = 3) -> DataFrame:
    staff = Tables(spark, folder)["staff"]
    return staff.select("employee_id", _pii.mask(F.col("phone"), keep_last).alias("phone_masked"))


def generalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    staff = Tables(spark, folder)["staff"]
    return staff.select(
        "employee_id",
        F.date_format("hire_date", "yyyy-MM").alias("hire_month"),
        _pii.generalize_date_text(F.col("birth_date"), "yyyy").alias("birth_year"),
    )


def replace_known_names(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, names = _staff_names(t)
    req = t["leave_requests"].select("employee_id", "shift_date", "kind", "note")
    return _privacy.with_names_replaced(req, "note", name_replacer(names), "note_out", "names_replaced")


PROFILE_ORDER = {
    "call_log": ["batch_id", "src_row"],
    "staff": ["employee_id"],
    "leave_requests": ["employee_id", "shift_date", "kind", "submitted_at"],
}


def pii_column_profile(spark: SparkSession, folder: str, sample: int = 2000) -> DataFrame:
    t = Tables(spark, folder)
    parts = [_privacy.column_profile(t[name], name, order, sample) for name, order in PROFILE_ORDER.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suggest_pii_policy(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cols = [(name, i, c) for i, name in enumerate(PROFILE_ORDER) for c in t[name].columns]
    columns = spark.createDataFrame(cols, "source_table string, table_order int, column_name string")
    return _privacy.suggest_policy(columns, pii_column_profile(spark, folder))


def anonymize_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The whole anonymisation job; returns the written anonymised staff."""
    paths = run_anonymisation(spark, Tables(spark, folder), fresh_output_dir(spark, "anonymize_tables"), secret_of(spark))
    return spark.read.parquet(paths["staff"]).select(
        "employee_id", "full_name", "agent_id", "team", "project", "hire_date", "contract", "phone", "email", "birth_date"
    )


def anonymized_releases(spark: SparkSession, folder: str, secret: str = "trial-secret", cut: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """The HR list released twice: the staff hired before ``cut``, then everybody, with the first release's aliases continued."""
    staff, out = Tables(spark, folder)["staff"], fresh_output_dir(spark, "anonymized_releases")
    for number, people in ((1, staff.where(F.col("hire_date") < F.lit(cut))), (2, staff)):
        release_staff(spark, people, f"{out}/alias_map", secret).write.parquet(f"{out}/releases/release={number}")
    return spark.read.parquet(f"{out}/releases").select("release", "employee_id", "full_name", "agent_id", "team", "project", "hire_month")


def pii_change_report(spark: SparkSession, folder: str) -> DataFrame:
    paths = run_anonymisation(spark, Tables(spark, folder), fresh_output_dir(spark, "pii_change_report"), secret_of(spark))
    return spark.read.parquet(paths["change_report"]).select("source_table", "column_name", "method", "n_rows", "changed")
