"""Order-dependent numbering that stays distributed.

A window with no partition key (or a key with few values, such as a project)
moves every row into one task. :func:`running_total` instead range-partitions
the rows on (group, order), sums within each partition, and adds the totals of
the partitions before it: a small table of one row per partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import materialize


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality on ``columns`` under which null equals null."""
    on = F.lit(True)
    for c in columns:
        on = on & left[c].eqNullSafe(right[c])
    return on


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    weight: Column | None = None,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``weight`` (default 1, which gives
    1-based row numbers) in ``order`` within each group. ``order`` must be a total
    order within a group for the numbering to be deterministic. Rows whose group is
    null are a group of their own.

    The partitioned rows are written once with their partition's number, and both
    the sums within partitions and the totals before them are read from there:
    partitioning twice would draw other borders each time.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    keyed = df.withColumn("_w", w)
    ranged = keyed.repartitionByRange(*[F.col(g) for g in group_cols], *order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged)
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_w").over(local_w))
    parts = ranged.groupBy("_pid", *group_cols).agg(F.sum("_w").alias("_part"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_part").over(before), F.lit(0))).drop("_part")
    joined = local.join(offsets, _same(local, offsets, ["_pid", *group_cols]), "inner")
    return joined.select(*[local[c] for c in df.columns if c != out], (F.col("_offset") + F.col("_local")).alias(out))


def competition_rank(df: DataFrame, group_cols: list[str], value: str, out: str = "position") -> DataFrame:
    """Rank by ``value`` descending within groups; equal values share a position
    and the next position skips (1, 1, 3). Computed on distinct values with
    their counts, then joined back."""
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_total(counts, group_cols, [F.col(value).desc()], F.col("_cnt"), "_through")
    ranked = ranked.withColumn(out, (F.col("_through") - F.col("_cnt") + 1).cast("int")).drop("_through", "_cnt")
    return df.join(ranked, _same(df, ranked, [*group_cols, value]), "inner").select(*[df[c] for c in df.columns if c != out], ranked[out])
