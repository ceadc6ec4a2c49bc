"""Operational KPIs, their green/amber/red bands (version v1), roll-ups and ranking.

Ratios are always a sum of numerators over a sum of denominators, never a mean
of ratios. Facts are aggregated to (employee, shift date) before calls,
attendance and agent states meet, so no join multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.operators.attendance import WINDOW_KEY
from switchyard.operators.ordering import competition_rank
from switchyard.operators.sequences import seconds_between
from switchyard.sources.lookups import broadcast_if_files_small

BAND_VERSION = "v1"
G, A, R, CHECK = "G", "A", "R", "check data"
SHARE_METRICS = ("kpi_login_rate", "kpi_productive_rate", "kpi_occupancy", "kpi_adherence")
ROLLUP_METRICS = (
    "kpi_calls_per_hour", "kpi_successes_per_hour", "kpi_close_rate", "kpi_login_rate",
    "kpi_productive_rate", "kpi_occupancy", "kpi_adherence",
)
RANKED_METRICS = ("kpi_calls_per_hour", "kpi_successes_per_hour", "kpi_close_rate")


def _at_least(v: Column, green: float, amber: float) -> Column:
    return F.when(v >= green, G).when(v >= amber, A).otherwise(R)


def _between(v: Column, g_lo: float, g_hi: float, r_lo: float, r_hi: float | None) -> Column:
    red = (v < r_lo) if r_hi is None else ((v < r_lo) | (v > r_hi))
    return F.when((v >= g_lo) & (v <= g_hi), G).when(red, R).otherwise(A)


def band(metric: str, project: Column, value: Column) -> Column:
    """The v1 band of ``value`` for ``metric`` and the row's project. A shared
    edge takes the better band; shares above 1 are "check data"; a null value
    or a project without bands gives null."""
    v = value
    if metric == "kpi_answer_rate":
        b = _at_least(v, 0.90, 0.85)
    elif metric == "kpi_calls_per_hour":
        b = (F.when(project == "BH-XE", _between(v, 21, 27, 18, None))
             .when(project == "CS-NET", _at_least(v, 6.5, 5.5)))
    elif metric == "kpi_successes_per_hour":
        b = _at_least(v, 1.1, 0.8)
    elif metric == "kpi_close_rate":
        b = _at_least(v, 0.10, 0.07)
    elif metric == "kpi_aht":
        b = (F.when(project == "BH-XE", _between(v, 170, 220, 150, 260))
             .when(project == "CS-NET", F.when(v <= 360, G).when(v <= 420, A).otherwise(R)))
    elif metric == "kpi_login_rate":
        b = _at_least(v, 0.95, 0.90)
    elif metric == "kpi_productive_rate":
        b = (F.when(project == "BH-XE", _at_least(v, 0.57, 0.50))
             .when(project == "CS-NET", _at_least(v, 0.60, 0.55)))
    elif metric == "kpi_occupancy":
        b = (F.when(project == "BH-XE", _between(v, 0.60, 0.80, 0.55, 0.88))
             .when(project == "CS-NET", _between(v, 0.75, 0.85, 0.65, 0.90)))
    elif metric == "kpi_adherence":
        b = _at_least(v, 0.95, 0.90)
    elif metric == "kpi_shrinkage":
        b = F.when(v < 0, F.lit(None)).when(v <= 0.12, G).when(v <= 0.20, A).otherwise(R)
    else:
        raise ValueError(f"no bands for {metric}")
    if metric in SHARE_METRICS:
        b = F.when(b.isNotNull() & (v > 1), F.lit(CHECK)).otherwise(b)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(b.cast("string"))


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _handle() -> Column:
    return F.coalesce(F.col("talk_s"), F.lit(0)) + F.coalesce(F.col("hold_s"), F.lit(0)) + F.coalesce(F.col("acw_s"), F.lit(0))


# What the KPIs read of the clean calls. The flag for calls without talk stands in for
# the rule trail, which takes every rule and check to build.
CALL_COLUMNS = (
    "employee_id", "shift_date", "call_date", "project", "direction", "status", "outcome_l2", "is_transfer",
    "is_stuck", "aht_eligible", "zero_talk", "talk_s", "hold_s", "acw_s",
)


def _zero_talk(clean: DataFrame) -> Column:
    return F.col("zero_talk") if "zero_talk" in clean.columns else F.array_contains("rules", "QT-04")


def _contact(clean: DataFrame, rules: Rules) -> Column:
    return ~F.col("is_transfer") & (F.col("status") == rules.contact_status) & ~_zero_talk(clean)


def _queued(rules: Rules) -> Column:
    return ~F.col("is_transfer") & (F.col("direction") == rules.inbound_direction)


def _only(calls: DataFrame, condition: Column) -> DataFrame:
    """The calls that a KPI counts, so that the others aren't parsed; :func:`call_sums` have left them out already."""
    return calls if "handled" in calls.columns else calls.filter(condition)


def _measures(clean: DataFrame, rules: Rules) -> dict[str, Column]:
    """What the KPIs count and add up of clean calls."""
    orig, eligible, contact, queued = ~F.col("is_transfer"), F.col("aht_eligible"), _contact(clean, rules), _queued(rules)
    return {
        "handled": F.count_if(orig),
        "contacts": F.count_if(contact),
        "successes": F.count_if(contact & (F.col("outcome_l2") == rules.success_outcome)),
        "productive_s": F.coalesce(F.sum(F.when(~F.col("is_stuck"), _handle())), F.lit(0)),
        "queued": F.count_if(queued),
        "answered": F.count_if(queued & (F.col("status") == rules.answered_status)),
        "eligible": F.count_if(eligible),
        "eligible_s": F.coalesce(F.sum(F.when(eligible, _handle())), F.lit(0)),
    }


SUM_KEYS = ("employee_id", "shift_date", "call_date", "project")
SUMS = ("handled", "contacts", "successes", "productive_s", "queued", "answered", "eligible", "eligible_s")


def call_sums(calls: DataFrame, keys: tuple[str, ...] = SUM_KEYS, sums: tuple[str, ...] = SUMS,
              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``sums`` per ``keys`` of clean calls, or of such sums by finer keys. Every KPI that reads
    calls takes either, so that outputs which combine KPIs go through the calls once."""
    measures = {c: F.sum(c) for c in sums} if "handled" in calls.columns else _measures(calls, rules)
    # Dates are aggregates, as Spark would move later tests of a grouping column to the scan, to parse every start time again there.
    dates = [c for c in keys if c.endswith("_date")]
    return (
        calls.groupBy(*[F.col(c).alias(f"_{c}") if c in dates else F.col(c) for c in keys])
        .agg(*[F.max(c).alias(c) for c in dates], *[measures[c].cast("bigint").alias(c) for c in sums])
        .select(*keys, *sums)
    )


def shift_facts(windows: DataFrame, presence: DataFrame, login: DataFrame) -> DataFrame:
    """Paid, present and logged-in time per (employee, shift date) of the roster."""
    return (
        windows.select(*WINDOW_KEY, "paid_min")
        .join(presence.select(*WINDOW_KEY, "presence_min"), WINDOW_KEY, "left")
        .join(login.select(*WINDOW_KEY, "login_s", "ready_s", "personal_s"), WINDOW_KEY, "left")
        .groupBy("employee_id", "shift_date")
        .agg(
            F.sum("paid_min").cast("bigint").alias("paid_min"),
            F.sum("presence_min").alias("presence_min"),
            F.sum("login_s").cast("bigint").alias("login_s"),
            F.sum("ready_s").cast("bigint").alias("ready_s"),
            F.sum("personal_s").cast("bigint").alias("personal_s"),
        )
    )


def agent_day_facts(clean: DataFrame, windows: DataFrame, presence: DataFrame, login: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (employee, shift date) from the roster and from calls."""
    # Undated calls are left out after counting, see call_sums.
    calls = call_sums(
        clean.filter(F.col("employee_id") != ""), ("employee_id", "shift_date"), ("handled", "contacts", "successes", "productive_s"), rules
    ).filter(F.col("shift_date").isNotNull())
    shifts = shift_facts(windows, presence, login)
    zero = F.lit(0).cast("bigint")
    return calls.join(shifts, ["employee_id", "shift_date"], "full_outer").select(
        "employee_id", "shift_date",
        *[F.coalesce(c, zero).alias(c) for c in ("handled", "contacts", "successes", "productive_s")],
        "paid_min", "presence_min", "login_s", "ready_s", "personal_s",
    )


def _staff(staff: DataFrame) -> DataFrame:
    return broadcast_if_files_small(staff.select("employee_id", "project", "team"))


def _graded(df: DataFrame, metric: str) -> DataFrame:
    return df.withColumn("value", _ratio("numerator", "denominator")).withColumn(
        "band", band(metric, F.col("project"), F.col("value"))
    )


def calls_per_hour(facts: DataFrame, staff: DataFrame) -> DataFrame:
    f = facts.filter(F.col("presence_min") > 0).join(_staff(staff), "employee_id", "inner")
    agg = f.groupBy("employee_id", "project").agg(
        F.sum("handled").cast("bigint").alias("numerator"), F.sum(F.col("presence_min") / 60).alias("denominator")
    )
    return _graded(agg, "kpi_calls_per_hour").select("employee_id", "project", "numerator", "denominator", "value", "band")


def successes_per_hour(facts: DataFrame, staff: DataFrame) -> DataFrame:
    s = _staff(staff).filter(F.col("project") == "BH-XE")
    f = facts.filter(F.col("presence_min") > 0).join(s, "employee_id", "inner")
    agg = f.groupBy("employee_id", "project").agg(
        F.sum("successes").cast("bigint").alias("numerator"), F.sum(F.col("presence_min") / 60).alias("denominator")
    )
    return _graded(agg, "kpi_successes_per_hour").select("employee_id", "project", "numerator", "denominator", "value", "band")


def close_rate(clean: DataFrame, staff: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    calls = _only(clean, _contact(clean, rules)).filter(F.col("employee_id") != "")
    sums = call_sums(calls, ("employee_id",), ("successes", "contacts"), rules).filter("contacts > 0")
    agg = sums.select("employee_id", F.col("successes").alias("numerator"), F.col("contacts").alias("denominator")).join(
        _staff(staff).drop("team"), "employee_id", "left"
    )
    return _graded(agg, "kpi_close_rate").select("employee_id", "project", "numerator", "denominator", "value", "band")


def aht(clean: DataFrame) -> DataFrame:
    """Mean handle time per project and per agent. Calls are summed once, by agent; projects add up those sums."""
    sums = call_sums(clean, ("project", "employee_id"), ("eligible_s", "eligible")).filter("eligible > 0")
    project = F.struct(F.lit("project").alias("level"), F.lit(None).cast("string").alias("employee_id"))
    agent = F.struct(F.lit("agent").alias("level"), F.col("employee_id"))
    levels = F.when(F.col("employee_id") != "", F.array(project, agent)).otherwise(F.array(project))
    rows = sums.select("project", F.explode(levels).alias("at"), "eligible_s", "eligible").groupBy("at.level", "project", "at.employee_id").agg(
        F.sum("eligible_s").alias("numerator"), F.sum("eligible").alias("denominator")
    )
    return _graded(rows, "kpi_aht")


def login_rate(facts: DataFrame, staff: DataFrame) -> DataFrame:
    """Login over presence time; :func:`shift_facts` will do for ``facts``, as no call counts here."""
    f = facts.filter((F.col("presence_min") > 0) & F.col("login_s").isNotNull()).join(_staff(staff), "employee_id", "inner")
    agg = f.groupBy("employee_id", "project").agg(
        F.sum(F.col("login_s") / 3600).alias("numerator"), F.sum(F.col("presence_min") / 60).alias("denominator")
    )
    return _graded(agg, "kpi_login_rate").select("employee_id", "project", "numerator", "denominator", "value", "band")


def productive_rate(facts: DataFrame, staff: DataFrame) -> DataFrame:
    f = facts.filter(F.col("presence_min") > 0).join(_staff(staff), "employee_id", "inner")
    agg = f.groupBy("employee_id", "project").agg(
        F.sum("productive_s").cast("bigint").alias("numerator"), F.sum(F.col("presence_min") * 60).alias("denominator")
    )
    return _graded(agg, "kpi_productive_rate").select("employee_id", "project", "numerator", "denominator", "value", "band")


def occupancy(facts: DataFrame, staff: DataFrame) -> DataFrame:
    f = facts.filter(F.col("ready_s") > 0).join(_staff(staff), "employee_id", "inner")
    agg = f.groupBy("employee_id", "project").agg(
        F.sum("productive_s").cast("bigint").alias("numerator"), F.sum("ready_s").cast("bigint").alias("denominator")
    )
    return _graded(agg, "kpi_occupancy").select("employee_id", "project", "numerator", "denominator", "value", "band")


def team_projects(staff: DataFrame) -> DataFrame:
    """Each team's most common project, ties to the smaller code."""
    counts = staff.groupBy("team", "project").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("team").agg(F.min_by("project", F.struct(-F.col("_n"), F.col("project"))).alias("project"))


def shrinkage(windows: DataFrame, login: DataFrame, staff: DataFrame) -> DataFrame:
    w = windows.join(_staff(staff).select("employee_id", "team"), "employee_id", "inner").join(
        login.select(*WINDOW_KEY, "ready_s"), WINDOW_KEY, "left"
    )
    agg = w.groupBy("team").agg(
        F.sum(F.col("paid_min") * 60).cast("bigint").alias("denominator"),
        F.coalesce(F.sum("ready_s"), F.lit(0)).cast("bigint").alias("_ready"),
    ).withColumn("numerator", F.col("denominator") - F.col("_ready"))
    agg = agg.join(team_projects(staff), "team", "left")
    return _graded(agg, "kpi_shrinkage").select("team", "project", "numerator", "denominator", "value", "band")


def adherence(windows: DataFrame, login: DataFrame, leave: DataFrame, staff: DataFrame) -> DataFrame:
    w = (
        windows.join(_staff(staff), "employee_id", "inner")
        .join(login, WINDOW_KEY, "inner")
        .join(leave.select(*WINDOW_KEY, "leave"), WINDOW_KEY, "left")
        .filter(F.col("login_s").isNotNull() & (F.coalesce(F.col("leave"), F.lit("none")) != "full_approved"))
    )
    agg = w.groupBy("employee_id", "project").agg(
        F.sum((F.col("login_s") - F.col("personal_s")) / 60).alias("numerator"),
        F.sum(seconds_between(F.col("start_ts"), F.col("end_ts")) / 60).cast("bigint").alias("denominator"),
    )
    return _graded(agg, "kpi_adherence").select("employee_id", "project", "numerator", "denominator", "value", "band")


def late_arrivals(windows: DataFrame, lateness: DataFrame, staff: DataFrame) -> DataFrame:
    people = windows.select("employee_id").distinct().join(_staff(staff).drop("team"), "employee_id", "inner")
    late = lateness.filter("is_late").groupBy("employee_id").agg(F.count(F.lit(1)).alias("late_shifts"))
    out = people.join(late, "employee_id", "left").select(
        "employee_id", "project", F.coalesce("late_shifts", F.lit(0)).cast("bigint").alias("late_shifts")
    )
    return out.withColumn(
        "band", F.when(F.col("late_shifts") == 0, G).when(F.col("late_shifts") <= 3, A).otherwise(R)
    )


def unexcused_absence(windows: DataFrame, matched: DataFrame, login: DataFrame, requests: DataFrame,
                      staff: DataFrame) -> DataFrame:
    req = requests.filter(F.col("kind").isin("leave_day", "leave_half_am") & (F.col("approval") != "rejected"))
    per_day = req.groupBy("employee_id", "shift_date").agg(F.bool_and(F.col("approval") == "pending").alias("_only_pending"))
    w = (
        windows.select(*WINDOW_KEY)
        .join(matched.select(*WINDOW_KEY, "in_ts", "out_ts"), WINDOW_KEY, "left")
        .join(login.select(*WINDOW_KEY, "login_s"), WINDOW_KEY, "left")
        .join(per_day, ["employee_id", "shift_date"], "left")
    )
    unattended = F.col("in_ts").isNull() & F.col("out_ts").isNull() & (F.coalesce(F.col("login_s"), F.lit(0)) == 0)
    agg = w.groupBy("employee_id").agg(
        F.count_if(unattended & F.col("_only_pending").isNull()).alias("unexcused"),
        F.count_if(unattended & F.coalesce(F.col("_only_pending"), F.lit(False))).alias("pending"),
    ).join(_staff(staff).drop("team"), "employee_id", "inner")
    return agg.select(
        "employee_id", "project", "unexcused", "pending",
        F.when(F.col("unexcused") >= 1, R).when(F.col("pending") >= 1, A).otherwise(G).alias("band"),
    )


def overtime_hours(blocks: DataFrame, staff: DataFrame) -> DataFrame:
    agg = blocks.groupBy("employee_id").agg(
        (F.sum("approved_blocks") / 2.0).alias("approved_h"),
        (F.sum("pending_blocks") / 2.0).alias("pending_h"),
        (F.sum("unregistered_blocks") / 2.0).alias("unregistered_h"),
    ).join(_staff(staff).drop("team"), "employee_id", "left")
    return agg.select(
        "employee_id", "project", "approved_h", "pending_h", "unregistered_h",
        F.when(F.col("unregistered_h") >= 0.5, R).when(F.col("pending_h") > 0, A).otherwise(G).alias("band"),
    )


def presence_gap(presence: DataFrame, login: DataFrame) -> DataFrame:
    j = presence.select(*WINDOW_KEY, "presence_min").join(login.select(*WINDOW_KEY, "login_s"), WINDOW_KEY, "inner")
    j = j.filter(F.col("presence_min").isNotNull() & F.col("login_s").isNotNull())
    gap = F.col("presence_min") - F.col("login_s") / 60.0
    return j.select(*WINDOW_KEY, gap.alias("gap_min")).withColumn(
        "band", F.when(F.col("gap_min") <= 30, G).when(F.col("gap_min") <= 60, A).otherwise(R)
    )


def wasted_hours(presence: DataFrame, login: DataFrame, staff: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    j = (
        presence.select(*WINDOW_KEY, "presence_min")
        .join(login.select(*WINDOW_KEY, "login_s"), WINDOW_KEY, "inner")
        .join(_staff(staff).select("employee_id", "team"), "employee_id", "inner")
        .filter(F.col("presence_min").isNotNull() & F.col("login_s").isNotNull())
    )
    wasted = F.greatest(F.lit(0.0), F.col("presence_min") - F.col("login_s") / 60.0 - rules.wasted_allowance_min)
    agg = j.groupBy("team", F.to_date(F.date_trunc("week", F.col("shift_date"))).alias("week")).agg(
        (F.sum(wasted) / 60.0).alias("wasted_h")
    )
    return agg.select(
        "team", "week", "wasted_h", (F.col("wasted_h") * F.lit(float(rules.hourly_rate))).alias("cost"),
        F.when(F.col("wasted_h") <= 2, G).when(F.col("wasted_h") <= 5, A).otherwise(R).alias("band"),
    )


def rollup(agent_rows: dict[str, DataFrame], staff: DataFrame) -> DataFrame:
    """Agent, team and project rows per metric, each a ratio of sums."""
    teams = _staff(staff).select("employee_id", F.col("team").alias("_team"))
    parts = []
    for metric, df in agent_rows.items():
        a = df.select(
            F.lit(metric).alias("metric"), "employee_id", "project",
            F.col("numerator").cast("double").alias("numerator"), F.col("denominator").cast("double").alias("denominator"),
        ).join(teams, "employee_id", "left")
        parts.append(a)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agent = rows.select(
        "metric", F.lit("agent").alias("level"), "project", F.lit(None).cast("string").alias("team"),
        "employee_id", "numerator", "denominator",
    )
    grouped = (
        rows.filter(F.col("project").isNotNull())
        .rollup("metric", "project", "_team")
        .agg(F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator"), F.grouping_id().alias("_g"))
        .filter(F.col("_g") <= 1)
    )
    grouped = grouped.select(
        "metric",
        F.when(F.col("_g") == 0, F.lit("team")).otherwise(F.lit("project")).alias("level"),
        "project",
        F.when(F.col("_g") == 0, F.col("_team")).alias("team"),
        F.lit(None).cast("string").alias("employee_id"),
        "numerator", "denominator",
    )
    out = agent.unionByName(grouped)
    return out.withColumn("value", F.try_divide(F.col("numerator"), F.col("denominator")))


def grade_rows(rolled: DataFrame) -> DataFrame:
    expr = F.lit(None).cast("string")
    for metric in ROLLUP_METRICS:
        expr = F.when(F.col("metric") == metric, band(metric, F.col("project"), F.col("value"))).otherwise(expr)
    return rolled.select("metric", "level", "project", "team", "employee_id", "value", expr.alias("band"))


def ranking(agent_rows: dict[str, DataFrame], facts: DataFrame, extension_map: DataFrame,
            unbalanced: DataFrame, bad_scans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Competition rank within (metric, project) of eligible, unflagged agents."""
    shifts = facts.filter(F.col("presence_min") > 0).groupBy("employee_id").agg(F.count(F.lit(1)).alias("_shifts"))
    flagged = (
        extension_map.filter((F.col("link_status") == "proposed") & F.col("employee_id").isNotNull()).select("employee_id")
        .unionByName(unbalanced.select("employee_id"))
        .unionByName(bad_scans.select("employee_id"))
        .distinct()
        .withColumn("_flag", F.lit(True))
    )
    parts = [
        df.select(F.lit(m).alias("metric"), "project", "employee_id", "value") for m, df in agent_rows.items()
        if m in RANKED_METRICS
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = (
        rows.filter(F.col("value").isNotNull())
        .join(shifts, "employee_id", "inner")
        .filter(F.col("_shifts") >= rules.min_ranked_shifts)
        .join(flagged, "employee_id", "left")
        .filter(F.col("_flag").isNull())
        .select("metric", "project", "employee_id", "value")
    )
    return competition_rank(rows, ["metric", "project"], "value", "position")


def answer_rate(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    # Undated calls have no day to count on.
    sums = call_sums(_only(clean, _queued(rules)), ("project", "call_date"), ("answered", "queued"), rules)
    agg = sums.filter("queued > 0 and call_date is not null").select(
        "project", "call_date", F.col("answered").alias("numerator"), F.col("queued").alias("denominator")
    )
    return _graded(agg, "kpi_answer_rate").select("project", "call_date", "numerator", "denominator", "value", "band")


def total_calls(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(~F.col("is_transfer"))
        .groupBy("project", "call_date")
        .agg(F.count("call_date").alias("total_calls"))
        .filter("total_calls > 0")
    )


def scorecard(answer: DataFrame, aht_rows: DataFrame, rolled: DataFrame) -> DataFrame:
    """Project-level ratio metrics for the period, graded with bands v1."""
    a = answer.groupBy("project").agg(
        F.sum("numerator").cast("double").alias("numerator"), F.sum("denominator").cast("double").alias("denominator")
    ).select(F.lit("kpi_answer_rate").alias("metric"), "project", "numerator", "denominator")
    h = aht_rows.filter(F.col("level") == "project").select(
        F.lit("kpi_aht").alias("metric"), "project",
        F.col("numerator").cast("double").alias("numerator"), F.col("denominator").cast("double").alias("denominator"),
    )
    r = rolled.filter(F.col("level") == "project").select("metric", "project", "numerator", "denominator")
    rows = a.unionByName(h).unionByName(r).withColumn("value", F.try_divide(F.col("numerator"), F.col("denominator")))
    expr = F.lit(None).cast("string")
    for metric in ("kpi_answer_rate", "kpi_aht", *ROLLUP_METRICS):
        expr = F.when(F.col("metric") == metric, band(metric, F.col("project"), F.col("value"))).otherwise(expr)
    return rows.withColumn("band", expr)
