"""Calls outside login sessions against a plain comparison with every session."""

import datetime as dt
import random

from switchyard.operators import compliance


def test_calls_outside_sessions_equal_brute_force(spark):
    # Made-up calls and sessions; times lie on a coarse grid so that they often coincide.
    rng = random.Random(11)
    start = dt.datetime(2026, 3, 2)
    sessions = []
    for agent in ("EXT000000", "EXT000001", "EXT000002"):
        at = start + dt.timedelta(hours=6)
        for _ in range(12):
            login = at + dt.timedelta(minutes=30 * rng.randint(0, 40))
            at = login + dt.timedelta(minutes=30 * rng.randint(0, 30))
            sessions.append((agent, login, at))
        if agent == "EXT000001":
            sessions.append((agent, at + dt.timedelta(hours=5), None))
    calls = []
    for i in range(1500):
        agent = rng.choice(["EXT000000"] * 6 + ["ext 000001", "EXT000002 ", "EXT000009", " ", None])
        ts = rng.choice([None] + [start + dt.timedelta(minutes=15 * rng.randint(0, 2200))] * 30)
        calls.append(("s0_2026-03-02", i, agent, ts, ts and ts.date()))
    want = set()
    for batch, row, raw, ts, _ in calls:
        agent = "".join((raw or "").split()).upper()
        own = [s for s in sessions if s[0] == agent]
        if agent and ts and not any(a <= ts and (b is None or ts < b) for _, a, b in own):
            ends = [abs((ts - x).total_seconds()) for s in own for x in s[1:] if x]
            want.add((batch, row, agent, ts, int(min(ends)) if ends else None))
    found = compliance.calls_outside_sessions(
        spark.createDataFrame(calls, "batch_id string, src_row long, agent_raw string, local_ts timestamp_ntz, call_date date"),
        spark.createDataFrame(sessions, "agent_id string, login_ts timestamp_ntz, logout_ts timestamp_ntz"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert any(r[4] is None for r in rows) and any(r[2] == "EXT000000" for r in rows)
