"""KPI formulas and bands on hand-made facts. All people, shifts and calls are made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from calls_fixture import rows
from switchyard.operators import audit, kpi
from switchyard.operators.calls import project_clean, raw_calls, tag_calls
from switchyard.plans import queries
from switchyard.plans.cleaning import CallCleaning
from switchyard.sources.lookups import load_lookups
from switchyard.sources.tables import Tables

DAY, NEXT = dt.date(2026, 3, 3), dt.date(2026, 3, 4)
KEY = "employee_id string, shift_date date, shift_code string"


def values(df, *columns):
    return {tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame([("A", "BH-XE", "T1"), ("B", "CS-NET", "T2"), ("C", "BH-XE", "T1")],
                                 "employee_id string, project string, team string")


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        ("A", DAY, 200, 50, 10, 16000, 480, 480.0, 28800, 24000, 600),
        # Without presence a day counts only where presence is not asked for.
        ("A", NEXT, 20, 5, 5, 2000, 480, None, 3600, 0, 0),
        ("B", DAY, 48, 40, 3, 20000, 480, 480.0, 27000, 25000, 0),
        ("C", DAY, 36, 9, 2, 3000, 240, 240.0, None, None, None),
    ], "employee_id string, shift_date date, handled long, contacts long, successes long, productive_s long, paid_min long, "
       "presence_min double, login_s long, ready_s long, personal_s long")


@pytest.fixture(scope="module")
def windows(spark):
    start, end = dt.datetime(2026, 3, 3, 8), dt.datetime(2026, 3, 3, 17)
    return spark.createDataFrame([("A", DAY, "S1", 480, start, end), ("B", DAY, "S1", 480, start, end), ("C", DAY, "S1", 240, start, end)],
                                 f"{KEY}, paid_min long, start_ts timestamp_ntz, end_ts timestamp_ntz")


@pytest.fixture(scope="module")
def login(spark):
    return spark.createDataFrame([("A", DAY, "S1", 28800, 24000, 600), ("B", DAY, "S1", 25200, 25000, 0)],
                                 f"{KEY}, login_s long, ready_s long, personal_s long")


@pytest.mark.parametrize("metric, expected", [
    (kpi.calls_per_hour, {("A", 25.0, "G"), ("B", 6.0, "A"), ("C", 9.0, "R")}),
    (kpi.successes_per_hour, {("A", 1.25, "G"), ("C", 0.5, "R")}),
    (kpi.login_rate, {("A", 1.0, "G"), ("B", 0.9375, "A")}),
    (kpi.productive_rate, {("A", 0.5556, "A"), ("B", 0.6944, "G"), ("C", 0.2083, "R")}),
    (kpi.occupancy, {("A", 0.6667, "G"), ("B", 0.8, "G")}),
])
def test_agent_ratios(facts, staff, metric, expected):
    assert values(metric(facts, staff), "employee_id", "value", "band") == expected


def test_shrinkage_counts_shifts_without_login(windows, login, staff):
    assert values(kpi.shrinkage(windows, login, staff), "team", "numerator", "value", "band") == {
        ("T1", 19200, 0.4444, "R"), ("T2", 3800, 0.1319, "A")}


def test_adherence_leaves_out_approved_leave(spark, windows, login, staff):
    leave = spark.createDataFrame([("B", DAY, "S1", "full_approved")], f"{KEY}, leave string")
    assert values(kpi.adherence(windows, login, leave, staff), "employee_id", "numerator", "denominator", "band") == {("A", 470.0, 540, "R")}


def test_lateness_absence_and_overtime(spark, windows, login, staff):
    late = spark.createDataFrame([("A", True), ("A", False)] + [("C", True)] * 4, "employee_id string, is_late boolean")
    assert values(kpi.late_arrivals(windows, late, staff), "employee_id", "late_shifts", "band") == {("A", 1, "A"), ("B", 0, "G"), ("C", 4, "R")}
    scans = spark.createDataFrame([("C", DAY, "S1", dt.datetime(2026, 3, 3, 8), None)], f"{KEY}, in_ts timestamp_ntz, out_ts timestamp_ntz")
    asked = spark.createDataFrame([("B", DAY, "leave_day", "pending"), ("A", DAY, "leave_day", "rejected")],
                                  "employee_id string, shift_date date, kind string, approval string")
    absent = kpi.unexcused_absence(windows, scans, login.where("false"), asked, staff)
    assert values(absent, "employee_id", "unexcused", "pending", "band") == {("A", 1, 0, "R"), ("B", 0, 1, "A"), ("C", 0, 0, "G")}
    blocks = spark.createDataFrame([("A", 2, 0, 1), ("A", 1, 0, 0), ("B", 0, 1, 0)],
                                   "employee_id string, approved_blocks long, pending_blocks long, unregistered_blocks long")
    assert values(kpi.overtime_hours(blocks, staff), "employee_id", "approved_h", "pending_h", "unregistered_h", "band") == {
        ("A", 1.5, 0.0, 0.5, "R"), ("B", 0.0, 0.5, 0.0, "A")}


def test_presence_without_login(spark, login, staff):
    presence = spark.createDataFrame([("A", DAY, "S1", 470.0), ("B", DAY, "S1", 480.0), ("C", DAY, "S1", 480.0)], f"{KEY}, presence_min double")
    assert values(kpi.presence_gap(presence, login), "employee_id", "gap_min", "band") == {("A", -10.0, "G"), ("B", 60.0, "A")}
    assert values(kpi.wasted_hours(presence, login, staff), "team", "week", "wasted_h", "cost", "band") == {
        ("T1", dt.date(2026, 3, 2), 0.0, 0.0, "G"), ("T2", dt.date(2026, 3, 2), 0.75, 45000.0, "G")}


CALLS = ("employee_id string, shift_date date, project string, status string, outcome_l2 string, rules array<string>, is_transfer boolean, "
         "is_stuck boolean, aht_eligible boolean, talk_s long, hold_s long, acw_s long")


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame([
        ("A", DAY, "BH-XE", "CONNECTED", "Thành công", [], False, False, True, 100, 0, 20),
        ("A", DAY, "BH-XE", "CONNECTED", "", ["QT-03"], True, False, False, 50, None, 0),
        ("A", DAY, "BH-XE", "CONNECTED", "", ["QT-06"], False, True, False, 8000, 0, 0),
        ("A", DAY, "BH-XE", "CONNECTED", "", ["QT-04"], False, False, False, 0, 0, 0),
        ("", DAY, "BH-XE", "CONNECTED", "", [], False, False, True, 300, 0, 0),
        (None, DAY, "BH-XE", "CONNECTED", "", [], False, False, True, 180, 0, 0),
    ], CALLS)


def test_agent_day_facts(spark, calls, windows, login):
    presence = spark.createDataFrame([("A", DAY, "S1", 470.0)], f"{KEY}, presence_min double")
    found = kpi.agent_day_facts(calls, windows, presence, login)
    assert values(found, "employee_id", "handled", "contacts", "successes", "productive_s", "paid_min", "presence_min", "ready_s") == {
        ("A", 3, 2, 1, 170, 480, 470.0, 24000), ("B", 0, 0, 0, 0, 480, None, 25000), ("C", 0, 0, 0, 0, 240, None, None)}


def test_handle_time_of_projects_includes_calls_without_an_agent(calls):
    assert values(kpi.aht(calls), "level", "project", "employee_id", "numerator", "denominator", "band") == {
        ("project", "BH-XE", None, 600, 3, "G"), ("agent", "BH-XE", "A", 120, 1, "R")}


def test_rule_breakdowns(spark, small):
    tagged = tag_calls(raw_calls(rows(spark, {"talk_s": "7300"}, {"talk_s": "9000"}, {"hold_s": "-5"}, {})), load_lookups(Tables(spark, small)))
    removed = spark.createDataFrame([("s00_2026-03-03", True), ("s00_2026-03-03", False)], "batch_id string, conflict boolean")
    found = values(audit.rule_breakdowns(tagged, removed).where("rule in ('QT-01', 'QT-05', 'QT-06')"), "rule", "dimension", "value", "n")
    assert found == {("QT-01", "conflicts", "", 1), ("QT-05", "column", "hold_s", 1), ("QT-06", "longest_talk", "", 9000)}


def test_call_volume_parses_start_times_once_and_no_notes(spark, small):
    volume = audit.agent_call_volume(CallCleaning(Tables(spark, small)).clean())
    plan = volume._jdf.queryExecution().optimizedPlan().toString()
    assert "nfc(" not in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "started_at" in line]


def test_undated_calls_have_no_volume(spark, small):
    calls = raw_calls(rows(spark, {}, {"started_at": "soon"}, {"started_at": ""}))
    clean = project_clean(tag_calls(calls, load_lookups(Tables(spark, small))))
    for counted, column in ((audit.agent_call_volume(clean), "originals"), (audit.hourly_call_volume(clean), "originals"),
                            (kpi.total_calls(clean), "total_calls")):
        assert [r[column] for r in counted.collect()] == [1]
    assert audit.daily_project_slice(clean).count() == 1


def test_rule_breakdowns_compose_no_notes(spark, small):
    assert "nfc(" not in queries.rule_breakdowns(spark, small)._jdf.queryExecution().optimizedPlan().toString()


def test_sums_of_calls_give_the_same_kpis(spark, calls, windows, login, staff):
    # Made-up calls, of which one has no date.
    dated = calls.withColumns({"call_date": F.col("shift_date"), "direction": F.lit("IN"), "status": F.lit("CONNECTED")})
    clean = dated.unionByName(dated.where("employee_id = 'A'").limit(1).withColumns({"shift_date": F.lit(None).cast("date"), "call_date": F.lit(None).cast("date")}))
    sums = kpi.call_sums(clean)
    assert sums.count() == 4
    presence = spark.createDataFrame([("A", DAY, "S1", 470.0)], f"{KEY}, presence_min double")
    for metric in (lambda c: kpi.agent_day_facts(c, windows, presence, login), lambda c: kpi.close_rate(c, staff), kpi.aht, kpi.answer_rate):
        assert metric(sums).dtypes == metric(clean).dtypes
        assert sorted(map(str, metric(sums).collect())) == sorted(map(str, metric(clean).collect()))


def test_row_loop_of_call_sums_is_small_enough_to_be_compiled(spark, small, capsys):
    """The JVM leaves methods of more than 8,000 bytes uncompiled, which makes every row many times slower."""
    sums = kpi.call_sums(CallCleaning(Tables(spark, small)).clean_by_text(kpi.CALL_COLUMNS))
    # Adaptive plans generate their code only as they run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sums.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
