"""Neighbour lookups along a time-ordered sequence, without one task per key.

A window partitioned by a key alone sends all of that key's rows to one task;
the shared auto-dialer seat, for example, carries a large share of all agent
events. These helpers partition by (key, calendar day) instead and carry the
boundary value from the nearest non-empty day through a small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_neighbour(df: DataFrame, keys: list[str], ts: str, order: list[str], value: Column,
                   out: str, direction: str = "next") -> DataFrame:
    """Add ``out``: ``value`` of the next (or previous) row of the same key in
    ``order`` (whose first column is the timestamp ``ts``); null at the end."""
    df = df.withColumn("_day", F.to_date(ts)).withColumn("_val", value)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys, "_day").orderBy(*ordering)
    step = F.lead("_val").over(w) if direction == "next" else F.lag("_val").over(w)
    df = df.withColumn("_near", step)
    agg = F.min_by if direction == "next" else F.max_by
    per_day = df.groupBy(*keys, "_day").agg(agg("_val", _order_struct(order)).alias("_edge"))
    days = Window.partitionBy(*keys).orderBy("_day")
    carry = F.lead("_edge").over(days) if direction == "next" else F.lag("_edge").over(days)
    per_day = per_day.withColumn("_carry", carry).drop("_edge")
    return (
        df.join(per_day, [*keys, "_day"], "left")
        .withColumn(out, F.coalesce(F.col("_near"), F.col("_carry")))
        .drop("_day", "_val", "_near", "_carry")
    )


def with_run_start(df: DataFrame, keys: list[str], ts: str, order: list[str], is_start: Column, out: str) -> DataFrame:
    """Add ``out``: the ``ts`` of the latest row at or before this one (same key,
    in ``order``) for which ``is_start`` holds — the start of the row's run."""
    df = df.withColumn("_day", F.to_date(ts)).withColumn("_start", F.when(is_start, F.col(ts)))
    ordering = [F.col(c).asc_nulls_first() for c in order]
    running = Window.partitionBy(*keys, "_day").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_local", F.max("_start").over(running))
    per_day = df.groupBy(*keys, "_day").agg(F.max("_start").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_carry", F.max("_last").over(before)).drop("_last")
    return (
        df.join(per_day, [*keys, "_day"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_day", "_start", "_local", "_carry")
    )


def explode_days(start: Column, end: Column) -> Column:
    """Every calendar day touched by [start, end], for bucketed interval joins."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def seconds_between(a: Column, b: Column) -> Column:
    """Whole seconds from ``a`` to ``b``."""
    return F.timestamp_diff("SECOND", a, b)
