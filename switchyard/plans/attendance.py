"""The attendance job: roster, scans, requests and agent states into
per-shift records, written as a monthly timesheet."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.operators import agent_states as st
from switchyard.operators import attendance as att
from switchyard.session import materialize
from switchyard.sources.tables import Tables


class Attendance:
    """Attendance and agent-state frames over one folder of tables, built lazily."""

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES, shared: bool = False):
        """With ``shared`` the login time in shifts, which several outputs reuse
        and which is the costliest attendance frame, is computed once and
        written (see :func:`switchyard.session.materialize`)."""
        self.tables = tables
        self.rules = rules
        self.shared = shared

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.shared else df

    @cached_property
    def windows(self) -> DataFrame:
        return att.shift_windows(self.tables["shift_roster"], self.tables["work_shifts"])

    @cached_property
    def clusters(self) -> DataFrame:
        return att.collapse_double_scans(self.tables["badge_scans"], self.rules)

    @cached_property
    def matched(self) -> DataFrame:
        return att.match_scans(self.windows, self.clusters, self.rules)

    @cached_property
    def leave(self) -> DataFrame:
        return att.leave_adjusted_shifts(self.windows, self.tables["leave_requests"])

    @cached_property
    def presence(self) -> DataFrame:
        return att.presence_per_shift(self.windows, self.matched, self.tables["leave_requests"])

    @cached_property
    def lateness(self) -> DataFrame:
        return att.lateness_penalties(self.matched, self.leave, self.rules)

    def overtime(self) -> DataFrame:
        return att.overtime_blocks(self.windows, self.matched, self.tables["leave_requests"], self.rules)

    def timesheet(self) -> DataFrame:
        return att.timesheet(self.windows, self.leave, self.matched, self.lateness, self.presence,
                             self.tables["staff"], self.rules)

    def month_close(self) -> DataFrame:
        """One payroll row per employee and month with a rostered shift. The parts
        are stacked and summed together, so one shuffle takes the place of three joins."""
        key = ["employee_id", F.trunc("shift_date", "month").alias("month")]
        hours = F.col("approved_blocks") * self.rules.overtime_block_min / 60
        parts = [
            self.timesheet().select(*key, "credit_days", "deduct_min", (F.col("status") == "leave").cast("int").alias("leave_shifts"),
                                    (F.col("status") == "absent").cast("int").alias("absent_shifts")),
            self.overtime().select(*key, hours.alias("approved_ot_h")),
            att.missing_scans(self.matched, self.rules).select(*key, F.col("over_allowance").cast("int").alias("scans_over")),
            att.bonus_eligibility(self.windows, self.lateness, self.rules).select("employee_id", "month", F.col("eligible").alias("bonus_eligible")),
        ]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        counts = ("deduct_min", "leave_shifts", "absent_shifts", "approved_ot_h", "scans_over")
        sums = {c: F.coalesce(F.sum(c), F.lit(0)) for c in counts}
        return rows.groupBy("employee_id", "month").agg(
            F.sum("credit_days").alias("credit_days"), *[s.alias(c) for c, s in sums.items()], F.bool_or("bonus_eligible").alias("bonus_eligible"))

    # agent states

    @cached_property
    def intervals(self) -> DataFrame:
        return st.state_intervals(self.tables["agent_events"])

    @cached_property
    def sessions(self) -> DataFrame:
        return st.login_sessions(self.intervals)

    @cached_property
    def login_in_shift(self) -> DataFrame:
        closed = self.sessions.filter(F.col("logout_ts").isNotNull()).select("agent_id", "login_ts", "logout_ts")
        cut = st.session_states(closed, self.intervals)
        return self._keep(
            st.login_time_in_shift(self.windows, self.tables["extension_map"], self.sessions, self.intervals, cut)
        )


PAYROLL_SCHEMA = (
    "employee_id string, month date, credit_days double, deduct_min bigint, leave_shifts bigint, absent_shifts bigint, "
    "approved_ot_h double, scans_over bigint, bonus_eligible boolean"
)


def run_month_close(spark: SparkSession, tables: Tables, out_dir: str, rules: Rules = DEFAULT_RULES) -> str:
    """Write the payroll sheet partitioned by month, replacing each written month."""
    path = f"{out_dir.rstrip('/')}/payroll"
    sheet = Attendance(tables, rules).month_close()
    (sheet.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return path


def run_timesheet(spark: SparkSession, tables: Tables, out_dir: str, rules: Rules = DEFAULT_RULES) -> str:
    """Write the timesheet partitioned by month, replacing each written month."""
    path = f"{out_dir.rstrip('/')}/timesheet"
    sheet = Attendance(tables, rules).timesheet().withColumn("month", F.date_format("shift_date", "yyyy-MM"))
    (sheet.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return path
