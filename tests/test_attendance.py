"""Attendance and agent-state cases on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchyard.operators import agent_states as st
from switchyard.operators import attendance as att
from switchyard.plans.attendance import Attendance

T = dt.datetime


@pytest.fixture()
def shifts(spark):
    return spark.createDataFrame(
        [("S", "07:30", "16:30", 60, "no", "day"), ("C", "13:30", "22:30", 60, "no", "late"),
         ("D", "22:00", "06:30", 30, "yes", "night"), ("PT", "17:00", "21:30", 0, "no", "part")],
        "shift_code string, start string, end string, break_min int, overnight string, description string")


def roster(spark, *r):
    return spark.createDataFrame(list(r), "employee_id string, shift_date date, shift_code string")


def scans(spark, *r):
    return spark.createDataFrame([(e, t, "GATE-1") for e, t in r], "employee_id string, scanned_at timestamp_ntz, device string")


def test_windows_paid_minutes(spark, shifts):
    w = att.shift_windows(roster(spark, ("e", dt.date(2026, 3, 3), "D"), ("e", dt.date(2026, 3, 3), "D"),
                                 ("e", dt.date(2026, 3, 4), "PT"), ("e", dt.date(2026, 3, 5), "OFF")), shifts)
    r = {x.shift_code: x for x in w.collect()}
    assert set(r) == {"D", "PT"}
    assert r["D"].end_ts == T(2026, 3, 4, 6, 30) and r["D"].paid_min == 480 and r["PT"].paid_min == 270


def test_double_scans_chain_across_midnight(spark):
    c = att.collapse_double_scans(scans(spark, ("e", T(2026, 3, 3, 23, 58)), ("e", T(2026, 3, 4, 0, 2)),
                                        ("e", T(2026, 3, 4, 0, 6)), ("e", T(2026, 3, 4, 0, 11)),
                                        ("e", T(2026, 3, 4, 0, 11))))
    got = sorted((r.first_ts, r.last_ts, r.scans) for r in c.collect())
    assert got == [(T(2026, 3, 3, 23, 58), T(2026, 3, 4, 0, 6), 3), (T(2026, 3, 4, 0, 11), T(2026, 3, 4, 0, 11), 2)]


def test_overnight_presence_and_morning_departure(spark, shifts):
    w = att.shift_windows(roster(spark, ("e", dt.date(2026, 3, 3), "D"), ("e", dt.date(2026, 3, 4), "S")), shifts)
    c = att.collapse_double_scans(scans(spark, ("e", T(2026, 3, 3, 21, 50)), ("e", T(2026, 3, 4, 6, 0)),
                                        ("e", T(2026, 3, 4, 7, 25)), ("e", T(2026, 3, 4, 16, 40))))
    m = att.match_scans(w, c)
    req = spark.createDataFrame([], "employee_id string, shift_date date, kind string, hours double, approval string, note string, submitted_at timestamp_ntz")
    p = {r.shift_code: r for r in att.presence_per_shift(w, m, req).collect()}
    assert p["D"].presence_min == 460.0 and p["D"].out_ts == T(2026, 3, 4, 6, 0)
    assert p["S"].in_ts == T(2026, 3, 4, 7, 25)


def test_single_scan_side_and_lateness(spark, shifts):
    w = att.shift_windows(roster(spark, ("e", dt.date(2026, 3, 3), "S"), ("f", dt.date(2026, 3, 3), "S")), shifts)
    c = att.collapse_double_scans(scans(spark, ("e", T(2026, 3, 3, 8, 6)), ("f", T(2026, 3, 3, 7, 31)),
                                        ("f", T(2026, 3, 3, 15, 59))))
    m = {r.employee_id: r for r in att.match_scans(w, c).collect()}
    assert m["e"].in_ts == T(2026, 3, 3, 8, 6) and m["e"].out_ts is None
    req = spark.createDataFrame([], "employee_id string, shift_date date, kind string, hours double, approval string, note string, submitted_at timestamp_ntz")
    leave = att.leave_adjusted_shifts(w, req)
    late = {r.employee_id: r for r in att.lateness_penalties(att.match_scans(w, c), leave).collect()}
    assert late["e"].late_min == 36 and late["e"].half_day and late["e"].is_late
    assert late["f"].late_min == 1 and late["f"].early_min == 31 and late["f"].half_day


def test_leave_and_overtime_blocks(spark, shifts):
    w = att.shift_windows(roster(spark, ("e", dt.date(2026, 3, 3), "S"), ("f", dt.date(2026, 3, 3), "S"),
                                 ("g", dt.date(2026, 3, 3), "S")), shifts)
    req = spark.createDataFrame(
        [("e", dt.date(2026, 3, 3), "overtime", 2.0, "approved", "", T(2026, 3, 1)),
         ("g", dt.date(2026, 3, 3), "leave_half_am", 4.0, "approved", "", T(2026, 3, 1))],
        "employee_id string, shift_date date, kind string, hours double, approval string, note string, submitted_at timestamp_ntz")
    c = att.collapse_double_scans(scans(spark, ("e", T(2026, 3, 3, 7, 20)), ("e", T(2026, 3, 3, 18, 32)),
                                        ("f", T(2026, 3, 3, 7, 20)), ("f", T(2026, 3, 3, 17, 56))))
    ot = {r.employee_id: r for r in att.overtime_blocks(w, att.match_scans(w, c), req).collect()}
    assert ot["e"].blocks == 4 and ot["e"].approved_blocks == 4
    assert ot["f"].blocks == 2 and ot["f"].unregistered_blocks == 2
    leave = {r.employee_id: r for r in att.leave_adjusted_shifts(w, req).collect()}
    assert leave["g"].leave == "half_approved" and leave["g"].expected_start == T(2026, 3, 3, 12, 30)


def test_state_intervals_tile_and_sessions(spark):
    ev = spark.createDataFrame([
        ("EXT1", T(2026, 3, 3, 22, 0), "LOGIN", None), ("EXT1", T(2026, 3, 3, 22, 1), "READY", None),
        ("ext 1", T(2026, 3, 3, 23, 30), "NOT_READY", " Personal"), ("EXT1", T(2026, 3, 4, 0, 30), "READY", None),
        ("EXT1", T(2026, 3, 4, 0, 40), "LOGIN", None), ("EXT1", T(2026, 3, 4, 6, 0), "LOGOUT", None),
        ("EXT1", T(2026, 3, 4, 6, 5), "LOGOUT", None), ("EXT1", T(2026, 3, 4, 6, 5), "LOGOUT", None),
    ], "agent_id string, ts timestamp_ntz, state string, reason string")
    iv = st.state_intervals(ev)
    closed = [r for r in iv.collect() if r.end_ts is not None]
    assert sum(r.seconds for r in closed) == (T(2026, 3, 4, 6, 5) - T(2026, 3, 3, 22, 0)).total_seconds()
    assert iv.count() == 7
    s = st.login_sessions(iv).collect()
    assert len(s) == 1 and s[0].login_ts == T(2026, 3, 3, 22, 0) and s[0].logout_ts == T(2026, 3, 4, 6, 0)
    # READY 22:01-23:30 and 00:30-00:40 start inside; the LOGIN at 00:40 is ignored but ends that state.
    assert s[0].not_ready_s == 3600 and s[0].ready_s == 5340 + 600


def test_month_close_of_hand_made_shifts(spark, shifts):
    march, april = [dt.date(2026, 3, d) for d in (3, 4, 5, 6)], [dt.date(2026, 4, d) for d in (7, 8, 9, 10)]
    requests = [("e", march[0], "overtime", 1.0, "approved", "", T(2026, 3, 1)), ("e", march[2], "leave_day", 8.0, "approved", "", T(2026, 3, 1))]
    tables = {
        "work_shifts": shifts,
        "shift_roster": roster(spark, *[("e", d, "S") for d in march], *[("p", d, "PT") for d in april], ("x", march[0], "S")),
        # e: on time with 65 minutes more, absent, on leave, 15 minutes late. p: four arrivals without a departure.
        "badge_scans": scans(spark, ("e", T(2026, 3, 3, 7, 25)), ("e", T(2026, 3, 3, 17, 35)), ("e", T(2026, 3, 6, 7, 45)), ("e", T(2026, 3, 6, 16, 30)),
                             *[("p", T(2026, 4, d.day, 16, 58)) for d in april]),
        "leave_requests": spark.createDataFrame(requests, "employee_id string, shift_date date, kind string, hours double, approval string, note string, submitted_at timestamp_ntz"),
        "staff": spark.createDataFrame([("e", "full_time"), ("p", "part_time")], "employee_id string, contract string"),
    }
    close = Attendance(tables).month_close()
    columns = ("employee_id", "month", "credit_days", "deduct_min", "leave_shifts", "absent_shifts", "approved_ot_h", "scans_over", "bonus_eligible")
    assert sorted(tuple(r) for r in close.select(*columns).collect()) == [
        ("e", dt.date(2026, 3, 1), 2.0, 15, 1, 1, 1.0, 0, True),
        ("p", dt.date(2026, 4, 1), 4 * 270 / 480, 0, 0, 0, 0.0, 1, True),
        ("x", dt.date(2026, 3, 1), None, 0, 0, 1, 0.0, 0, True),
    ]
