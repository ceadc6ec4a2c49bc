"""Attendance from rosters, badge scans and leave requests.

Shift windows come from the roster and the shift catalogue; scans are merged
into clusters, assigned to the nearest window, and turned into arrival,
departure, presence, lateness, overtime and a timesheet. Every table here is
keyed by (employee_id, shift_date, shift_code), so the joins between them line
up on one partitioning. Scans meet windows through a join on employee and day
(each window is exploded over the days its tolerance touches), never through a
range join over all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.operators.sequences import explode_days, seconds_between, with_neighbour, with_run_start
from switchyard.sources.lookups import broadcast_if_files_small, hhmm_seconds

WINDOW_KEY = ["employee_id", "shift_date", "shift_code"]


def shift_windows(roster: DataFrame, work_shifts: DataFrame) -> DataFrame:
    """Start, end, break and paid minutes of every rostered working shift."""
    shifts = broadcast_if_files_small(
        work_shifts.select(
            "shift_code",
            (hhmm_seconds(F.col("start")) / 60).cast("int").alias("_start_min"),
            ((hhmm_seconds(F.col("end")) / 60).cast("int") + F.when(F.col("overnight") == "yes", 1440).otherwise(0)).alias("_end_min"),
            F.col("break_min").cast("int").alias("break_min"),
        )
    )
    day = F.col("shift_date").cast("timestamp_ntz")
    return (
        roster.select(*WINDOW_KEY).distinct()
        .join(shifts, "shift_code", "inner")
        .select(
            *WINDOW_KEY,
            F.timestamp_add("MINUTE", F.col("_start_min"), day).alias("start_ts"),
            F.timestamp_add("MINUTE", F.col("_end_min"), day).alias("end_ts"),
            "break_min",
            (F.col("_end_min") - F.col("_start_min") - F.col("break_min")).cast("int").alias("paid_min"),
        )
    )


def collapse_double_scans(scans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clusters of one person's scans less than the gap apart (chained)."""
    s = scans.filter(F.col("scanned_at").isNotNull()).select("employee_id", F.col("scanned_at").alias("ts"))
    s = with_neighbour(s, ["employee_id"], "ts", ["ts"], F.col("ts"), "_prev", "previous")
    start = F.col("_prev").isNull() | (seconds_between(F.col("_prev"), F.col("ts")) >= rules.double_scan_gap_s)
    s = with_run_start(s, ["employee_id"], "ts", ["ts"], start, "_cluster")
    return s.groupBy("employee_id", "_cluster").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("scans")
    ).drop("_cluster")


def _abs_seconds(a: Column, b: Column) -> Column:
    return F.abs(seconds_between(a, b))


def match_scans(windows: DataFrame, clusters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Arrival and departure per window from the clusters assigned to it.

    A cluster is a candidate for a window of its employee when its first scan
    lies within the tolerance around the window; it goes to the candidate
    whose nearer boundary is closest, ties to the earlier window.
    """
    tol = rules.match_tolerance_h
    lo = F.timestamp_add("HOUR", F.lit(-tol), F.col("start_ts"))
    hi = F.timestamp_add("HOUR", F.lit(tol), F.col("end_ts"))
    w = windows.select(*WINDOW_KEY, "start_ts", "end_ts", lo.alias("_lo"), hi.alias("_hi")).withColumn(
        "_d", explode_days(F.col("_lo"), F.col("_hi"))
    )
    c = clusters.withColumn("_d", F.to_date("first_ts"))
    cand = c.join(w, ["employee_id", "_d"], "inner").filter(
        (F.col("first_ts") >= F.col("_lo")) & (F.col("first_ts") <= F.col("_hi"))
    )
    dist = F.least(_abs_seconds(F.col("first_ts"), F.col("start_ts")), _abs_seconds(F.col("last_ts"), F.col("end_ts")))
    chosen = cand.groupBy("employee_id", "first_ts").agg(
        F.min_by(
            F.struct("shift_date", "shift_code", "last_ts", "start_ts", "end_ts"),
            F.struct(dist, F.col("start_ts"), F.col("shift_code")),
        ).alias("w")
    ).select("employee_id", "first_ts", "w.*")
    per_window = chosen.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.min("first_ts").alias("_first"),
        F.max("last_ts").alias("_last"),
        F.first("start_ts").alias("_start"),
        F.first("end_ts").alias("_end"),
    )
    arrival = _abs_seconds(F.col("_first"), F.col("_start")) <= _abs_seconds(F.col("_last"), F.col("_end"))
    one = F.col("clusters") == 1
    per_window = per_window.select(
        *WINDOW_KEY,
        F.when(~one | arrival, F.col("_first")).alias("in_ts"),
        F.when(~one | ~arrival, F.col("_last")).alias("out_ts"),
        "clusters",
    )
    return windows.select(*WINDOW_KEY).join(per_window, WINDOW_KEY, "left").select(
        *WINDOW_KEY, "in_ts", "out_ts", F.coalesce("clusters", F.lit(0)).cast("int").alias("clusters")
    )


def leave_per_day(requests: DataFrame) -> DataFrame:
    """Leave requests per employee and date, by kind and approval state."""
    r = requests.filter(F.col("kind").isin("leave_day", "leave_half_am") & (F.col("approval") != "rejected"))
    day, half = F.col("kind") == "leave_day", F.col("kind") == "leave_half_am"
    ok, pending = F.col("approval") == "approved", F.col("approval") == "pending"
    return r.groupBy("employee_id", "shift_date").agg(
        F.bool_or(day & ok).alias("_day_ok"),
        F.bool_or(half & ok).alias("_half_ok"),
        F.bool_or(day & pending).alias("_day_pending"),
        F.bool_or(half & pending).alias("_half_pending"),
        F.max(F.when(half & ok, F.col("hours"))).alias("_half_hours"),
    )


def leave_adjusted_shifts(windows: DataFrame, requests: DataFrame) -> DataFrame:
    """Leave state per window; approved morning leave moves the expected start
    by its hours plus the break."""
    j = windows.join(leave_per_day(requests), ["employee_id", "shift_date"], "left")
    leave = (
        F.when(F.col("_day_ok"), F.lit("full_approved"))
        .when(F.col("_half_ok"), F.lit("half_approved"))
        .when(F.col("_day_pending"), F.lit("full_pending"))
        .when(F.col("_half_pending"), F.lit("half_pending"))
        .otherwise(F.lit("none"))
    )
    shift = (F.col("_half_hours") * 3600).cast("bigint") + F.col("break_min") * 60
    j = j.withColumn("leave", leave)
    return j.select(
        *WINDOW_KEY,
        "leave",
        F.when(F.col("leave") == "half_approved", F.timestamp_add("SECOND", shift, F.col("start_ts")))
        .otherwise(F.col("start_ts")).alias("expected_start"),
        F.col("end_ts").alias("expected_end"),
    )


def presence_per_shift(windows: DataFrame, matched: DataFrame, requests: DataFrame) -> DataFrame:
    """Last scan minus first scan minus the break (none on approved morning leave)."""
    half_ok = (
        requests.filter((F.col("kind") == "leave_half_am") & (F.col("approval") == "approved"))
        .select("employee_id", "shift_date").distinct().withColumn("_half_ok", F.lit(True))
    )
    j = matched.join(windows.select(*WINDOW_KEY, "break_min"), WINDOW_KEY, "inner").join(
        half_ok, ["employee_id", "shift_date"], "left"
    )
    brk = F.when(F.col("_half_ok"), F.lit(0)).otherwise(F.col("break_min"))
    return j.select(
        *WINDOW_KEY, "in_ts", "out_ts",
        (seconds_between(F.col("in_ts"), F.col("out_ts")) / 60.0 - brk).alias("presence_min"),
    )


def lateness_penalties(matched: DataFrame, leave: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Late arrival and early departure per shift with their deductions."""
    j = matched.join(leave, WINDOW_KEY, "inner").filter(
        (F.col("in_ts").isNotNull() | F.col("out_ts").isNotNull()) & (F.col("leave") != "full_approved")
    )
    late = F.when(F.col("in_ts") > F.col("expected_start"),
                  F.floor(seconds_between(F.col("expected_start"), F.col("in_ts")) / 60)).otherwise(0)
    early = F.when(F.col("out_ts") < F.col("expected_end"),
                   F.floor(seconds_between(F.col("out_ts"), F.col("expected_end")) / 60)).otherwise(0)
    j = j.withColumns({"late_min": late.cast("int"), "early_min": early.cast("int")})
    lo, hi = rules.late_ignore_min, rules.late_deduct_max_min

    def deducted(c: Column) -> Column:
        return F.when((c >= lo) & (c <= hi), c).otherwise(0)

    return j.select(
        *WINDOW_KEY, "late_min", "early_min",
        (deducted(F.col("late_min")) + deducted(F.col("early_min"))).cast("int").alias("deduct_min"),
        ((F.col("late_min") > hi) | (F.col("early_min") > hi)).alias("half_day"),
        (F.col("late_min") >= lo).alias("is_late"),
    )


def missing_scans(matched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shifts with exactly one side scanned, numbered per employee and month."""
    one = matched.filter(F.col("in_ts").isNull() != F.col("out_ts").isNull())
    month = Window.partitionBy("employee_id", F.trunc("shift_date", "month")).orderBy("shift_date", "shift_code")
    return one.select(
        *WINDOW_KEY,
        F.when(F.col("in_ts").isNull(), F.lit("arrival")).otherwise(F.lit("departure")).alias("missing_side"),
        F.row_number().over(month).cast("int").alias("nth"),
    ).withColumn("over_allowance", F.col("nth") > rules.missing_scan_allowance)


def overtime_blocks(windows: DataFrame, matched: DataFrame, requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Time after shift end in whole blocks, split by overtime requests."""
    block = rules.overtime_block_min
    ot = requests.filter(F.col("kind") == "overtime").groupBy("employee_id", "shift_date").agg(
        F.sum(F.when(F.col("approval") == "approved", F.col("hours"))).alias("_ok_h"),
        F.sum(F.when(F.col("approval") == "pending", F.col("hours"))).alias("_pend_h"),
    )
    j = matched.join(windows.select(*WINDOW_KEY, "end_ts"), WINDOW_KEY, "inner").filter(F.col("out_ts") > F.col("end_ts"))
    j = j.withColumn("ot_min", F.floor(seconds_between(F.col("end_ts"), F.col("out_ts")) / 60).cast("int"))
    j = j.withColumn("blocks", F.floor(F.col("ot_min") / block).cast("int")).filter(F.col("blocks") >= 1)
    j = j.join(ot, ["employee_id", "shift_date"], "left")
    per_hour = 60 // block
    ok = F.least(F.col("blocks"), F.floor(F.coalesce("_ok_h", F.lit(0.0)) * per_hour).cast("int"))
    j = j.withColumn("approved_blocks", ok.cast("int"))
    pend = F.least(F.col("blocks") - F.col("approved_blocks"), F.floor(F.coalesce("_pend_h", F.lit(0.0)) * per_hour).cast("int"))
    j = j.withColumn("pending_blocks", pend.cast("int"))
    return j.select(
        *WINDOW_KEY, "ot_min", "blocks", "approved_blocks", "pending_blocks",
        (F.col("blocks") - F.col("approved_blocks") - F.col("pending_blocks")).cast("int").alias("unregistered_blocks"),
    )


def timesheet(windows: DataFrame, leave: DataFrame, matched: DataFrame, lateness: DataFrame,
              presence: DataFrame, staff: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One timesheet row per rostered shift: status, presence, deduction, credit."""
    contracts = broadcast_if_files_small(staff.select("employee_id", F.col("contract").alias("_contract")))
    j = (
        windows.select(*WINDOW_KEY, "paid_min")
        .join(leave.select(*WINDOW_KEY, "leave"), WINDOW_KEY, "left")
        .join(matched.select(*WINDOW_KEY, "in_ts", "out_ts"), WINDOW_KEY, "left")
        .join(lateness.select(*WINDOW_KEY, "half_day", "deduct_min"), WINDOW_KEY, "left")
        .join(presence.select(*WINDOW_KEY, "presence_min"), WINDOW_KEY, "left")
        .join(contracts, "employee_id", "left")
    )
    status = (
        F.when(F.col("leave") == "full_approved", F.lit("leave"))
        .when(F.col("in_ts").isNull() & F.col("out_ts").isNull(), F.lit("absent"))
        .when(F.coalesce("half_day", F.lit(False)), F.lit("half_day"))
        .otherwise(F.lit("present"))
    )
    j = j.withColumn("status", status)
    factor = F.when(F.col("status") == "present", 1.0).when(F.col("status") == "half_day", 0.5).otherwise(0.0)
    credit = (
        F.when(F.col("_contract") == "full_time", factor)
        .when(F.col("_contract") == "part_time", factor * F.col("paid_min") / float(rules.full_day_hours * 60))
    )
    return j.select(
        *WINDOW_KEY, "status", "presence_min",
        F.coalesce("deduct_min", F.lit(0)).cast("int").alias("deduct_min"),
        credit.cast("double").alias("credit_days"),
    )


def bonus_eligibility(windows: DataFrame, lateness: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    month = F.trunc("shift_date", "month").alias("month")
    months = windows.select("employee_id", month).distinct()
    late = lateness.filter("is_late").groupBy("employee_id", month).agg(F.count(F.lit(1)).alias("late_count"))
    return months.join(late, ["employee_id", "month"], "left").select(
        "employee_id", "month", F.coalesce("late_count", F.lit(0)).cast("bigint").alias("late_count")
    ).withColumn("eligible", F.col("late_count") <= rules.late_bonus_limit)


def invalid_scans(scans: DataFrame, staff: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Badge scans with an unknown employee or device, no time, a repeated
    (employee, time) key or a date before the hire date."""
    from switchyard.sources.lookups import broadcast_if_small

    people = broadcast_if_files_small(staff.select(F.col("employee_id").alias("_emp"), F.col("hire_date").alias("_hire")))
    repeated = broadcast_if_small(
        scans.filter(F.col("scanned_at").isNotNull()).groupBy("employee_id", "scanned_at")
        .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("employee_id", "scanned_at", F.lit(True).alias("_rep"))
    )
    j = scans.join(people, F.col("employee_id") == F.col("_emp"), "left").join(repeated, ["employee_id", "scanned_at"], "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("_emp").isNull(), F.lit("unknown_employee")),
            F.when(~F.col("device").isin(*rules.devices), F.lit("unknown_device")),
            F.when(F.col("scanned_at").isNull(), F.lit("null_time")),
            F.when(F.col("_rep"), F.lit("repeated")),
            F.when(F.to_date("scanned_at") < F.col("_hire"), F.lit("before_hire")),
        )
    )
    return j.select("employee_id", "scanned_at", "device", problems.alias("problems")).filter(F.size("problems") > 0)
