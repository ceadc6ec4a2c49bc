"""The cleaning job's writes, reruns and the incremental stream."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from calls_fixture import rows
from switchyard.operators.ordering import competition_rank, running_total
from switchyard.plans.anonymisation import continued_aliases
from switchyard.plans.cleaning import CLEAN_SCHEMA, REJECTED_SCHEMA, run_cleaning, run_days
from switchyard.sources.tables import CALL_LOG_COLUMNS, Tables

LOOKUPS = ("extension_map", "outcome_codes", "campaigns", "work_shifts")


def test_rerun_replaces_batches_and_clears_stale_rejects(spark, small, scratch):
    t = Tables(spark, small)
    first = rows(spark, {"call_id": "CG100005"}, {"call_id": "CG100005"}, {}, batch="s00_2026-03-03")
    other = rows(spark, {}, {}, batch="s00_2026-03-04")
    run_cleaning(spark, t, scratch, call_log=first.unionByName(other))
    rej = spark.read.schema(REJECTED_SCHEMA).parquet(f"{scratch}/rejected")
    assert rej.filter(F.col("batch_id") == "s00_2026-03-03").count() == 1
    fixed = rows(spark, {"call_id": "CG100005"}, {"call_id": "CG100006"}, {}, batch="s00_2026-03-03")
    run_cleaning(spark, t, scratch, call_log=fixed)
    rej = spark.read.schema(REJECTED_SCHEMA).parquet(f"{scratch}/rejected")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{scratch}/clean")
    assert rej.filter(F.col("batch_id") == "s00_2026-03-03").count() == 0
    assert clean.filter(F.col("batch_id") == "s00_2026-03-03").count() == 3
    assert clean.filter(F.col("batch_id") == "s00_2026-03-04").count() == 2
    totals = spark.read.parquet(f"{scratch}/audit/control_totals")
    t3 = totals.filter(F.col("batch_id") == "s00_2026-03-03").collect()
    assert len(t3) == 1 and t3[0].passed and t3[0].rejected_rows == 0 and t3[0].rule_version == "v1"


def deliver(batch, folder, columns=CALL_LOG_COLUMNS):
    """Write a made-up batch as an export file with its columns in the given order."""
    found = batch.orderBy("src_row").toPandas()
    Path(folder).mkdir(parents=True, exist_ok=True)
    found[list(columns)].to_csv(f"{folder}/call_log_{found.batch_id[0]}.csv", index=False)


def test_vanished_batch_is_missing_in_a_reused_folder(spark, small, scratch):
    day = dt.date(2026, 3, 5)
    for name in LOOKUPS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    calls = f"{scratch}/in/call_log.parquet"
    other = rows(spark, {}, batch="s00_2026-03-04")
    for batch, want in ((rows(spark, {}, batch="s00_2026-03-05"), "ok"), (other, "missing")):
        batch.unionByName(other).write.mode("overwrite").parquet(calls)
        assert [r.status for r in run_days(spark, Tables(spark, f"{scratch}/in"), f"{scratch}/out", day, day).collect()] == [want]


def test_tables_see_files_that_land_later(spark, scratch):
    path = f"{scratch}/badge_scans.parquet"
    scan = spark.createDataFrame([("NV1", None)], "employee_id string, scanned_at timestamp")
    for n in (1, 2):
        scan.write.mode("append").parquet(path)
        assert Tables(spark, scratch)["badge_scans"].count() == n


def test_anonymisation_keeps_aliases_of_earlier_runs(spark, scratch):
    # Made-up people.
    people = [("NV1", "An Example"), ("NV3", "Chi Example"), ("NV2", "Binh Example")]
    path = f"{scratch}/aliases"
    first = {r.key: r.alias for r in continued_aliases(spark, spark.createDataFrame(people[:2], "employee_id string, full_name string"), path).collect()}
    second = {r.key: r.alias for r in continued_aliases(spark, spark.createDataFrame(people, "employee_id string, full_name string"), path).collect()}
    assert first.items() < second.items() and len(set(second.values())) == 3


@pytest.mark.parametrize("n", [30_000, 300_000])
def test_numbering_has_no_gaps(spark, n):
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.lit("x").alias("other"))
    found = running_total(df, ["g"], [F.col("k")])
    want = F.row_number().over(Window.partitionBy("g").orderBy("k"))
    assert found.count() == n and found.withColumn("want", want).where("position <> want").count() == 0
    values = df.select("g", (F.pmod(F.col("k"), F.lit(n // 10))).alias("v"))
    ranked = competition_rank(values, ["g"], "v").withColumn("want", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert ranked.count() == n and ranked.where("position <> want").count() == 0
