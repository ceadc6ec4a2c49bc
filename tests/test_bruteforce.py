"""Attendance and agent-state queries against plain-Python versions of their
definitions, row by row, on the small tables."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from switchyard.plans import queries

RANK = {"LOGIN": 0, "READY": 1, "NOT_READY": 2, "LOGOUT": 3}
H4 = dt.timedelta(hours=4)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def norm_agent(a):
    return re.sub(r"\s+", "", a or "").upper()


@pytest.fixture(scope="module")
def t(small):
    return {n: load(small, n) for n in ("shift_roster", "work_shifts", "badge_scans", "agent_events", "extension_map")}


def windows(t):
    shifts = {w["shift_code"]: w for w in t["work_shifts"]}
    out = {}
    for r in t["shift_roster"]:
        w = shifts.get(r["shift_code"])
        if w is None:
            continue
        day = dt.datetime.combine(r["shift_date"], dt.time())
        h, m = map(int, w["start"].split(":"))
        start = day + dt.timedelta(hours=h, minutes=m)
        h, m = map(int, w["end"].split(":"))
        end = day + dt.timedelta(hours=h, minutes=m, days=1 if w["overnight"] == "yes" else 0)
        out[(r["employee_id"], r["shift_date"], r["shift_code"])] = (start, end)
    return out


def sorted_events(t):
    ev = set()
    for e in t["agent_events"]:
        if e["ts"] is None:
            continue
        reason = (e["reason"] or "").strip().lower() or None
        ev.add((norm_agent(e["agent_id"]), e["ts"], e["state"], reason))
    by = defaultdict(list)
    for a, ts, s, r in ev:
        by[a].append((ts, s, r))
    for a in by:
        by[a].sort(key=lambda x: (x[0], RANK.get(x[1], 4), x[1], x[2] is not None, x[2] or ""))
    return by


def intervals(t):
    out = defaultdict(list)
    for a, evs in sorted_events(t).items():
        for i, (ts, s, r) in enumerate(evs):
            out[a].append((ts, evs[i + 1][0] if i + 1 < len(evs) else None, s, r))
    return out


def sessions(t):
    out = defaultdict(list)
    for a, evs in sorted_events(t).items():
        opened = None
        for ts, s, _ in evs:
            if s == "LOGIN" and opened is None:
                opened = ts
            elif s == "LOGOUT" and opened is not None:
                out[a].append((opened, ts))
                opened = None
        if opened is not None:
            out[a].append((opened, None))
    return out


def overlap(a0, a1, b0, b1):
    return max(0, int((min(a1, b1) - max(a0, b0)).total_seconds()))


def test_match_scans(spark, small, t):
    win = windows(t)
    by_emp = defaultdict(list)
    for s in t["badge_scans"]:
        if s["scanned_at"] is not None:
            by_emp[s["employee_id"]].append(s["scanned_at"])
    assigned = defaultdict(list)
    for e, ts in by_emp.items():
        ts.sort()
        clusters = []
        for x in ts:
            if clusters and (x - clusters[-1][1]).total_seconds() < 300:
                clusters[-1][1] = x
            else:
                clusters.append([x, x])
        for first, last in clusters:
            cands = [(min(abs((first - s0).total_seconds()), abs((last - s1).total_seconds())), s0, k[2], k)
                     for k, (s0, s1) in win.items() if k[0] == e and s0 - H4 <= first <= s1 + H4]
            if cands:
                assigned[min(cands)[3]].append((first, last))
    want = {}
    for k, (s0, s1) in win.items():
        cl = assigned.get(k, [])
        if not cl:
            want[k] = (None, None, 0)
        elif len(cl) == 1:
            f, l = cl[0]
            want[k] = (f, None, 1) if abs((f - s0).total_seconds()) <= abs((l - s1).total_seconds()) else (None, l, 1)
        else:
            want[k] = (min(c[0] for c in cl), max(c[1] for c in cl), len(cl))
    got = {(r.employee_id, r.shift_date, r.shift_code): (r.in_ts, r.out_ts, r.clusters)
           for r in queries.match_scans_to_shifts(spark, small).collect()}
    assert got == want


def test_login_sessions(spark, small, t):
    iv = intervals(t)
    want = set()
    for a, ss in sessions(t).items():
        for lo, lout in ss:
            if lout is None:
                want.add((a, lo, None, None, None, None))
                continue
            ready = sum(int((min(e, lout) - s).total_seconds()) for s, e, st, _ in iv[a]
                        if st == "READY" and e is not None and lo <= s < lout)
            nready = sum(int((min(e, lout) - s).total_seconds()) for s, e, st, _ in iv[a]
                         if st == "NOT_READY" and e is not None and lo <= s < lout)
            want.add((a, lo, lout, int((lout - lo).total_seconds()), ready, nready))
    got = {tuple(r) for r in queries.login_sessions(spark, small).collect()}
    assert got == want


def test_login_time_in_shift(spark, small, t):
    iv, ss = intervals(t), sessions(t)
    exts = defaultdict(list)
    for m in t["extension_map"]:
        if m["employee_id"] is not None:
            exts[m["employee_id"]].append(m["agent_id"])
    want = {}
    for k, (w0, w1) in windows(t).items():
        if not exts.get(k[0]):
            want[k] = (None, None, None)
            continue
        login = ready = personal = 0
        for a in exts[k[0]]:
            for lo, lout in ss.get(a, []):
                if lout is None:
                    continue
                login += overlap(w0, w1, lo, lout)
                for s, e, st, _ in iv.get(a, []):
                    if st == "READY" and e is not None and lo <= s < lout:
                        ready += overlap(w0, w1, s, min(e, lout))
            for s, e, st, r in iv.get(a, []):
                if st == "NOT_READY" and r == "personal" and e is not None:
                    personal += overlap(w0, w1, s, e)
        want[k] = (login, ready, personal)
    got = {(r.employee_id, r.shift_date, r.shift_code): (r.login_s, r.ready_s, r.personal_s)
           for r in queries.login_time_in_shift(spark, small).collect()}
    assert got == want


def test_unbalanced_and_outside(spark, small, t):
    evs = sorted_events(t)
    exts = defaultdict(list)
    for m in t["extension_map"]:
        if m["employee_id"] is not None:
            exts[m["employee_id"]].append(m["agent_id"])
    win = windows(t)
    want_unbalanced = set()
    for k, (w0, w1) in win.items():
        near = [(ts, RANK.get(s, 4), s, r is not None, r or "") for a in exts.get(k[0], []) for ts, s, r in evs.get(a, [])
                if w0 - H4 <= ts <= w1 + H4]
        if not near:
            continue
        near.sort()
        states = [x[2] for x in near]
        logins, logouts = states.count("LOGIN"), states.count("LOGOUT")
        if states[0] != "LOGIN" or states[-1] != "LOGOUT" or logins != logouts:
            want_unbalanced.add((*k, len(near), states[0], states[-1], logins, logouts))
    got = {tuple(r) for r in queries.unbalanced_sessions(spark, small).collect()}
    assert got == want_unbalanced
    emp_of = defaultdict(list)
    for m in t["extension_map"]:
        if m["employee_id"] is not None:
            emp_of[m["agent_id"]].append(m["employee_id"])
    want_out = []
    for a, es in evs.items():
        for e in emp_of.get(a, []):
            for ts, s, _ in es:
                if not any(k[0] == e and w0 - H4 <= ts <= w1 + H4 for k, (w0, w1) in win.items()):
                    want_out.append((a, e, ts, s))
    got_out = sorted(tuple(r) for r in queries.events_outside_shifts(spark, small).collect())
    assert got_out == sorted(want_out)
