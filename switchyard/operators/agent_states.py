"""Agent state events from the switch: intervals, login sessions, time in shift.

A state lasts until the same agent's next event. Events are normalised (the
extension without white space, upper-cased; the not-ready reason trimmed and
lower-cased) and exact repeats after normalisation count once. Sequential
steps use :mod:`switchyard.operators.sequences`, so the shared seat, which logs
for every site, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.functions.text import canonical_code, strip_ws
from switchyard.operators.attendance import WINDOW_KEY
from switchyard.operators.sequences import explode_days, seconds_between, with_neighbour
from switchyard.sources.lookups import broadcast_if_files_small, broadcast_if_small

STATES = ("LOGIN", "READY", "NOT_READY", "LOGOUT")
ORDER = ["ts", "_rank", "state", "reason"]


def state_rank(state: Column) -> Column:
    """Tie order of events at the same instant: LOGIN, READY, NOT_READY, LOGOUT, others."""
    expr = F.lit(len(STATES))
    for i, s in reversed(list(enumerate(STATES))):
        expr = F.when(state == s, F.lit(i)).otherwise(expr)
    return expr


def normalized_events(agent_events: DataFrame) -> DataFrame:
    """Events with a time, normalised, exact repeats removed."""
    reason = F.lower(strip_ws(F.col("reason")))
    return (
        agent_events.filter(F.col("ts").isNotNull())
        .select(
            canonical_code("agent_id").alias("agent_id"),
            "ts",
            "state",
            F.when(reason != "", reason).alias("reason"),
        )
        .distinct()
        .withColumn("_rank", state_rank(F.col("state")))
    )


def state_intervals(agent_events: DataFrame) -> DataFrame:
    """One interval per event, ending at the agent's next event (null when last)."""
    ev = normalized_events(agent_events)
    ev = with_neighbour(ev, ["agent_id"], "ts", ORDER, F.col("ts"), "end_ts", "next")
    return ev.select(
        "agent_id", F.col("ts").alias("start_ts"), "end_ts", "state", "reason",
        seconds_between(F.col("ts"), F.col("end_ts")).alias("seconds"), "_rank",
    )


def login_sessions(intervals: DataFrame) -> DataFrame:
    """LOGIN to the following LOGOUT; a LOGIN inside an open session and a LOGOUT
    outside one are ignored. READY and NOT_READY intervals that start inside a
    closed session are summed, cut at the logout."""
    lo = intervals.filter(F.col("state").isin("LOGIN", "LOGOUT")).withColumnRenamed("start_ts", "ts")
    lo = with_neighbour(lo, ["agent_id"], "ts", ORDER, F.col("state"), "_prev_state", "previous")
    effective = lo.filter(F.col("state") != F.coalesce(F.col("_prev_state"), F.lit("LOGOUT")))
    effective = with_neighbour(effective, ["agent_id"], "ts", ORDER, F.col("ts"), "_next_ts", "next")
    sessions = effective.filter(F.col("state") == "LOGIN").select(
        "agent_id", F.col("ts").alias("login_ts"), F.col("_next_ts").alias("logout_ts")
    )
    inside = session_states(sessions, intervals)
    totals = inside.groupBy("agent_id", "login_ts").agg(
        F.sum(F.when(F.col("state") == "READY", F.col("cut_s"))).alias("_ready"),
        F.sum(F.when(F.col("state") == "NOT_READY", F.col("cut_s"))).alias("_not_ready"),
    )
    closed = F.col("logout_ts").isNotNull()
    zero = F.lit(0).cast("bigint")
    return sessions.join(totals, ["agent_id", "login_ts"], "left").select(
        "agent_id", "login_ts", "logout_ts",
        seconds_between(F.col("login_ts"), F.col("logout_ts")).alias("seconds"),
        F.when(closed, F.coalesce("_ready", zero)).cast("bigint").alias("ready_s"),
        F.when(closed, F.coalesce("_not_ready", zero)).cast("bigint").alias("not_ready_s"),
    )


def session_states(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """READY and NOT_READY intervals starting inside a closed session, cut at its
    logout: (agent_id, login_ts, logout_ts, state, reason, start_ts, cut_end, cut_s)."""
    s = sessions.filter(F.col("logout_ts").isNotNull()).withColumn(
        "_d", explode_days(F.col("login_ts"), F.col("logout_ts"))
    )
    i = intervals.filter(F.col("state").isin("READY", "NOT_READY") & F.col("end_ts").isNotNull()).withColumn(
        "_d", F.to_date("start_ts")
    )
    j = i.join(s, ["agent_id", "_d"], "inner").filter(
        (F.col("start_ts") >= F.col("login_ts")) & (F.col("start_ts") < F.col("logout_ts"))
    )
    cut_end = F.least(F.col("end_ts"), F.col("logout_ts"))
    return j.select(
        "agent_id", "login_ts", "logout_ts", "state", "reason", "start_ts", cut_end.alias("cut_end"),
        seconds_between(F.col("start_ts"), cut_end).alias("cut_s"),
    )


def _overlap_by_window(windows: DataFrame, spans: DataFrame, start: str, end: str, value: str) -> DataFrame:
    """Sum over spans of overlap seconds with each window, joined on extension
    and day; a pair is kept only on the day its overlap begins, so it counts once."""
    w = windows.withColumn("_d", explode_days(F.col("start_ts"), F.col("end_ts")))
    s = spans.select("agent_id", F.col(start).alias("_span_s"), F.col(end).alias("_span_e"))
    s = s.withColumn("_d", explode_days(F.col("_span_s"), F.col("_span_e")))
    j = w.join(s, ["agent_id", "_d"], "inner")
    lo = F.greatest(F.col("start_ts"), F.col("_span_s"))
    hi = F.least(F.col("end_ts"), F.col("_span_e"))
    j = j.filter((lo < hi) & (F.to_date(lo) == F.col("_d")))
    return j.groupBy(*WINDOW_KEY).agg(F.sum(seconds_between(lo, hi)).alias(value))


def login_time_in_shift(windows: DataFrame, extension_map: DataFrame, sessions: DataFrame,
                        intervals: DataFrame, cut_states: DataFrame) -> DataFrame:
    """Logged-in, ready (inside sessions) and personal not-ready seconds inside
    each rostered window; null when the employee has no extension."""
    ext = broadcast_if_files_small(
        extension_map.filter(F.col("employee_id").isNotNull()).select("employee_id", "agent_id")
    )
    wx = windows.select(*WINDOW_KEY, "start_ts", "end_ts").join(ext, "employee_id", "inner")
    closed = sessions.filter(F.col("logout_ts").isNotNull())
    login = _overlap_by_window(wx, closed, "login_ts", "logout_ts", "_login")
    ready = _overlap_by_window(wx, cut_states.filter(F.col("state") == "READY"), "start_ts", "cut_end", "_ready")
    personal_iv = intervals.filter(
        (F.col("state") == "NOT_READY") & (F.col("reason") == "personal") & F.col("end_ts").isNotNull()
    ).select("agent_id", F.col("start_ts").alias("_s"), F.col("end_ts").alias("_e"))
    personal = _overlap_by_window(wx, personal_iv, "_s", "_e", "_personal")
    has_ext = wx.select(*WINDOW_KEY).distinct().withColumn("_has", F.lit(True))
    zero = F.lit(0).cast("bigint")
    out = (
        windows.select(*WINDOW_KEY)
        .join(has_ext, WINDOW_KEY, "left")
        .join(login, WINDOW_KEY, "left")
        .join(ready, WINDOW_KEY, "left")
        .join(personal, WINDOW_KEY, "left")
    )
    return out.select(
        *WINDOW_KEY,
        *[F.when(F.col("_has"), F.coalesce(F.col(c), zero)).cast("bigint").alias(n)
          for c, n in (("_login", "login_s"), ("_ready", "ready_s"), ("_personal", "personal_s"))],
    )


def invalid_state_events(agent_events: DataFrame, extension_map: DataFrame) -> DataFrame:
    """Raw events with a bad or unmapped agent, no time, a repeated (agent, time)
    key, an unknown state or a not-ready event without reason."""
    norm = canonical_code("agent_id")
    mapped = broadcast_if_files_small(extension_map.select(F.col("agent_id").alias("_mapped")).distinct())
    repeated = broadcast_if_small(
        agent_events.filter(F.col("ts").isNotNull())
        .groupBy(norm.alias("_norm"), F.col("ts").alias("_ts"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("_norm", "_ts", F.lit(True).alias("_rep"))
    )
    j = (
        agent_events.withColumn("_norm", norm)
        .join(mapped, F.col("_norm") == F.col("_mapped"), "left")
        .join(repeated.withColumnRenamed("_norm", "_rnorm"),
              (F.col("_norm") == F.col("_rnorm")) & (F.col("ts") == F.col("_ts")), "left")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("agent_id") != F.col("_norm"), F.lit("bad_format")),
            F.when(F.col("_mapped").isNull(), F.lit("unmapped_agent")),
            F.when(F.col("ts").isNull(), F.lit("null_time")),
            F.when(F.col("_rep"), F.lit("repeated_key")),
            F.when(~F.col("state").isin(*STATES), F.lit("unknown_state")),
            F.when((F.col("state") == "NOT_READY") & (F.coalesce(strip_ws(F.col("reason")), F.lit("")) == ""), F.lit("missing_reason")),
        )
    )
    return j.select("agent_id", "ts", "state", "reason", problems.alias("problems")).filter(F.size("problems") > 0)


def _events_near_windows(windows: DataFrame, extension_map: DataFrame, intervals: DataFrame, rules: Rules) -> DataFrame:
    tol = rules.match_tolerance_h
    ext = broadcast_if_files_small(
        extension_map.filter(F.col("employee_id").isNotNull()).select("employee_id", "agent_id")
    )
    lo = F.timestamp_add("HOUR", F.lit(-tol), F.col("start_ts"))
    hi = F.timestamp_add("HOUR", F.lit(tol), F.col("end_ts"))
    w = windows.select(*WINDOW_KEY, lo.alias("_lo"), hi.alias("_hi")).join(ext, "employee_id", "inner").withColumn(
        "_d", explode_days(F.col("_lo"), F.col("_hi"))
    )
    ev = intervals.withColumn("_d", F.to_date("start_ts"))
    return w.join(ev, ["agent_id", "_d"], "inner").filter(
        (F.col("start_ts") >= F.col("_lo")) & (F.col("start_ts") <= F.col("_hi"))
    )


def unbalanced_sessions(windows: DataFrame, extension_map: DataFrame, intervals: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Windows whose nearby events do not open with LOGIN, close with LOGOUT, or
    balance logins and logouts."""
    near = _events_near_windows(windows, extension_map, intervals, rules)
    order = F.struct("start_ts", "_rank", "state", "reason")
    per = near.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.min_by("state", order).alias("first_state"),
        F.max_by("state", order).alias("last_state"),
        F.count_if(F.col("state") == "LOGIN").alias("logins"),
        F.count_if(F.col("state") == "LOGOUT").alias("logouts"),
    )
    return per.filter(
        (F.col("first_state") != "LOGIN") | (F.col("last_state") != "LOGOUT") | (F.col("logins") != F.col("logouts"))
    )


def state_time_totals(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("agent_id", "state", "reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("seconds"),
        F.count_if(F.col("end_ts").isNull()).alias("open_events"),
    )


def events_outside_shifts(windows: DataFrame, extension_map: DataFrame, intervals: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Events of mapped agents outside every window (with tolerance) of their employee."""
    ext = broadcast_if_files_small(
        extension_map.filter(F.col("employee_id").isNotNull()).select("agent_id", "employee_id")
    )
    ev = intervals.join(ext, "agent_id", "inner").select("agent_id", "employee_id", "start_ts", "state", "_rank", "reason")
    keys = ["agent_id", "employee_id", "start_ts", "state", "_rank", "reason"]
    near = _events_near_windows(windows, extension_map, intervals, rules).select(*keys).distinct().withColumn(
        "_near", F.lit(True)
    )
    return (
        ev.alias("ev").join(near.alias("nr"), [F.col(f"ev.{k}").eqNullSafe(F.col(f"nr.{k}")) for k in keys], "left")
        .filter(F.col("nr._near").isNull())
        .select("ev.agent_id", "ev.employee_id", "ev.start_ts", "ev.state")
    )
