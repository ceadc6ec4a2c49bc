"""Calls that should not have been: against a customer's wish, or by an agent who was not logged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.functions.text import canonical_code, is_blank, strip_ws
from switchyard.operators.calls import with_outcome
from switchyard.operators.sequences import seconds_between
from switchyard.sources.lookups import Lookups


def do_not_call_breaches(calls: DataFrame, lookups: Lookups, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outbound calls made later than the customer's first request not to be called again.

    ``calls`` are deduplicated raw calls with local_ts. Customers are the same
    across all sites and projects. Transfer legs are no calls of their own, and
    calls without a time or a customer take no part. Requests are reduced to one
    row per customer before the join.
    """
    known = calls.withColumn("customer_id", strip_ws("customer_id")).filter(F.col("local_ts").isNotNull() & (F.col("customer_id") != ""))
    requests = with_outcome(known, lookups, rules).filter(F.col("outcome_l2") == rules.do_not_call_outcome)
    requests = requests.groupBy("customer_id").agg(F.min("local_ts").alias("requested_at"))
    dialled = known.filter((F.col("direction") == rules.outbound_direction) & is_blank("parent_call_id"))
    return dialled.join(requests, "customer_id").filter(F.col("local_ts") > F.col("requested_at")).select(
        "batch_id", "src_row", "customer_id", canonical_code("agent_raw").alias("agent_id"), "local_ts", "requested_at"
    )


def calls_outside_sessions(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Calls whose extension had no login session at their time, with the seconds to its nearest login or logout.

    ``calls`` are deduplicated raw calls with local_ts; calls without a time or
    an extension take no part. A session holds from its login until its logout,
    or for good without one. Logins and logouts are listed per extension and
    day, next to the last one before and the first one after that day, so each
    call needs only its own day's row: a shared extension with very many calls is
    joined day by day, never gathered.
    """
    handled = calls.select("batch_id", "src_row", canonical_code("agent_raw").alias("agent_id"), "local_ts", "call_date")
    handled = handled.filter(F.col("local_ts").isNotNull() & (F.col("agent_id") != ""))
    # At one instant a login counts after a logout; a session that ends as it begins holds at no time.
    lasting = F.col("logout_ts").isNull() | (F.col("logout_ts") > F.col("login_ts"))
    marks = sessions.select("agent_id", F.explode(F.array(F.struct(F.col("login_ts").alias("ts"), lasting.alias("inside")),
                                                          F.struct(F.col("logout_ts").alias("ts"), F.lit(False).alias("inside")))).alias("mark"))
    marks = marks.filter(F.col("mark.ts").isNotNull()).groupBy("agent_id", F.to_date("mark.ts").alias("call_date")).agg(
        F.array_sort(F.collect_list("mark")).alias("marks"))
    days = handled.select("agent_id", "call_date").distinct().join(marks, ["agent_id", "call_date"], "full")
    in_order = Window.partitionBy("agent_id").orderBy("call_date")
    before = F.last(F.element_at("marks", -1), True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(F.element_at("marks", 1), True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    near = handled.join(days.withColumns({"before": before, "after": after}), ["agent_id", "call_date"])
    last = F.coalesce(F.try_element_at(F.filter("marks", lambda m: m["ts"] <= F.col("local_ts")), F.lit(-1)), "before")
    following = F.coalesce(F.try_element_at(F.filter("marks", lambda m: m["ts"] > F.col("local_ts")), F.lit(1)), "after")
    outside = near.select("batch_id", "src_row", "agent_id", "local_ts", last.alias("last"), following.alias("following")).filter(
        ~F.coalesce("last.inside", F.lit(False)))
    gap = F.least(seconds_between(F.col("last.ts"), F.col("local_ts")), seconds_between(F.col("local_ts"), F.col("following.ts")))
    return outside.select("batch_id", "src_row", "agent_id", "local_ts", gap.cast("long").alias("gap_s"))
