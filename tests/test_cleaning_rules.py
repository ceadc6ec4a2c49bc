"""Boundary cases of each cleaning rule on hand-made rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from calls_fixture import rows
from switchyard.operators.calls import (
    HEAD_FLAGS,
    TAIL_FLAGS,
    Deduplication,
    has_token,
    raw_calls,
    tag_calls,
    with_durations,
    with_local_time,
    with_shift_date,
)
from switchyard.functions.text import remove_ws, strip_ws
from switchyard.plans.cleaning import CallCleaning
from switchyard.sources.files import MissingColumnsError
from switchyard.sources.lookups import LookupKeyError, load_lookups
from switchyard.sources.tables import CALL_LOG_COLUMNS, Tables


@pytest.fixture(scope="module")
def lookups(spark, small):
    return load_lookups(Tables(spark, small))


def tag(spark, lookups, *overrides):
    df = tag_calls(raw_calls(rows(spark, *overrides)), lookups)
    return {r["src_row"]: r for r in df.collect()}


def test_local_time_shapes(spark):
    df = with_local_time(raw_calls(rows(
        spark,
        {"started_at": "2026-03-18T01:12:00Z"},
        {"started_at": "2026-03-08T20:00:00Z"},
        {"started_at": " 2026-03-03 10:00:00\t"},
        {"started_at": "14/03/2026 10:00"},
        {"started_at": "2026-02-30 10:00:00"},
        {"started_at": "2026-03-03 10:00:00.5"},
        {"started_at": ""},
    )))
    r = {x.src_row: x for x in df.collect()}
    assert r[2].local_ts == dt.datetime(2026, 3, 18, 8, 12) and r[2].is_utc
    assert r[3].local_ts == dt.datetime(2026, 3, 9, 3, 0) and r[3].call_date == dt.date(2026, 3, 9)
    assert r[4].local_ts == dt.datetime(2026, 3, 3, 10, 0) and not r[4].is_utc
    for k in (5, 6, 7, 8):
        assert r[k].local_ts is None and r[k].is_utc is False and r[k].call_hour is None


def test_duration_parsing_and_flags(spark):
    df = with_durations(raw_calls(rows(
        spark,
        {"talk_s": "60.0", "wait_s": "1e2"},
        {"talk_s": "12.5"},
        {"talk_s": "abc"},
        {"talk_s": "NaN"},
        {"acw_s": "-58"},
        {"talk_s": "7200"},
        {"talk_s": "7201"},
        {"talk_s": "0"},
        {"talk_s": "0", "status": "NO_ANSWER"},
        {"talk_s": "30", "status": "NO_ANSWER"},
        {"wait_s": "0"},
    )))
    r = {x.src_row: x for x in df.collect()}
    assert r[2].talk_s_raw == 60 and r[2].wait_s_raw == 100 and not r[2].bad_duration
    assert r[3].talk_s_raw is None and r[3].bad_duration
    assert r[4].bad_duration and r[5].bad_duration
    assert r[6].acw_s_clamped == 0 and r[6].negative
    assert not r[7].stuck and r[8].stuck
    assert r[9].zero_talk and not r[10].zero_talk
    assert r[11].talk_not_connected and r[12].zero_wait


def test_shift_date_cutoff_and_crossing(spark):
    df = with_shift_date(with_durations(with_local_time(raw_calls(rows(
        spark,
        {"started_at": "2026-03-04 06:29:59"},
        {"started_at": "2026-03-04 06:30:00"},
        {"started_at": "2026-03-04 23:59:30", "wait_s": "10", "talk_s": "60", "hold_s": "0"},
        {"started_at": "2026-03-04 02:00:00", "talk_s": "999999999999999999"},
    )))), 6 * 3600 + 30 * 60)
    r = {x.src_row: x for x in df.collect()}
    assert r[2].early and r[2].shift_date == dt.date(2026, 3, 3)
    assert not r[3].early and r[3].shift_date == dt.date(2026, 3, 4)
    assert r[4].crosses_midnight and r[4].shift_date == dt.date(2026, 3, 4) and r[4].qt07
    assert r[5].crosses_midnight


def test_agent_tokens(spark, lookups):
    r = tag(spark, lookups,
            {"agent_raw": "ext000101"},
            {"agent_raw": "EXT 000101"},
            {"agent_raw": "EXT999999"},
            {"agent_raw": "", "status": "ABANDONED", "talk_s": "0", "direction": "IN"},
            {"agent_raw": "", "status": "ANSWERED", "direction": "IN"},
            {"agent_raw": "   "})
    assert r[2].agent_id == "EXT000101" and r[2].employee_id != "" and "QT-08:DINH_DANG" in r[2].rules
    assert "QT-08:DINH_DANG" in r[3].rules
    assert r[4].rules[:1] == ["QT-08:NGOAI_DS"] and "CHUA-CO-QT:ma_agent_la" in r[4].rules
    assert "QT-09:HOP_LE" in r[5].rules and "QT-09:GAN_CO" in r[6].rules
    assert "QT-08:DINH_DANG" in r[7].rules and "QT-09:GAN_CO" in r[7].rules


def test_out_of_hours_boundaries(spark, lookups):
    # 2026-03-07 is a Saturday, 2026-03-08 a Sunday.
    r = tag(spark, lookups,
            {"started_at": "2026-03-07 08:30:00"}, {"started_at": "2026-03-07 20:29:59"},
            {"started_at": "2026-03-07 08:29:59"}, {"started_at": "2026-03-07 20:30:00"},
            {"started_at": "2026-03-08 12:00:00"},
            {"started_at": "2026-03-08 23:00:00", "direction": "IN", "queue": "IB-NET", "project": "CS-NET",
             "status": "ANSWERED"})
    assert not r[2].qt10 and not r[3].qt10
    assert r[4].qt10 and r[5].qt10 and r[6].qt10 and r[6].closed_day
    assert not r[7].qt10


def test_rule_trail_order_and_checks(spark, lookups):
    # The phone-like customer ID is made up for the test.
    r = tag(spark, lookups,
            {"started_at": "2026-03-03T20:00:00Z", "parent_call_id": "CG100009", "talk_s": "0", "acw_s": "-1",
             "agent_raw": "ext000101", "customer_id": "0912345678"})
    assert r[2].rules[:5] == ["QT-02", "QT-03", "QT-04", "QT-05", "QT-07"]
    assert r[2].rules[5] == "QT-08:DINH_DANG"
    assert "CHUA-CO-QT:ma_khach_hang_sai_mau" in r[2].rules
    assert len(set(r[2].rules)) == len(r[2].rules)


def test_deduplication(spark):
    df = rows(spark,
              {"call_id": "CG100005", "note": "a"}, {"call_id": "CG100005", "note": "b"},
              {"call_id": "CG100006"}, {"call_id": "CG100006"},
              {"call_id": ""}, {"call_id": ""},
              {"call_id": "CG100005", "batch_id": "s01_2026-03-03"})
    d = Deduplication(raw_calls(df))
    kept = {(r.batch_id, r.src_row) for r in d.kept().collect()}
    rej = {r.src_row: r for r in d.rejected().collect()}
    assert set(rej) == {3, 5}
    assert rej[3].kept_src_row == 2 and rej[3].conflict
    assert rej[5].kept_src_row == 4 and not rej[5].conflict
    assert len(kept) + len(rej) == df.count()


def test_missing_column_fails(spark):
    with pytest.raises(MissingColumnsError, match="note"):
        raw_calls(rows(spark, {}).drop("note"))


def test_repeated_lookup_key_fails(spark, data_root):
    import os

    odd = f"{data_root}/odd"
    if not os.path.exists(odd):
        pytest.skip("no odd tables")
    with pytest.raises(LookupKeyError):
        load_lookups(Tables(spark, odd))


def test_clean_is_kept_rows_and_law(spark, small):
    c = CallCleaning(Tables(spark, small))
    raw = c.raw.count()
    assert c.clean().count() + c.rejected().count() == raw
    assert c.clean().filter(F.col("aht_eligible").isNull()).count() == 0


def test_row_loops_are_small_enough_to_be_compiled(spark, small, capsys):
    """The JVM leaves methods of more than 8,000 bytes uncompiled, which makes every row many times slower."""
    clean = CallCleaning(Tables(spark, small)).clean()
    # Adaptive plans generate their code only as they run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_white_space_is_that_of_python(spark):
    spaces = [chr(i) for i in range(0x110000) if chr(i).isspace()]
    texts = [f"{s}a{s}b{s}" for s in [*spaces, "\u200b", "\x00", "".join(spaces)]]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws("t"), remove_ws("t")).collect()
    assert [tuple(r) for r in found] == [(t, t.strip(), "".join(t.split())) for t in texts]


def test_many_repeated_ids_are_grouped_once(spark):
    # Made-up IDs, each seen twice in its file.
    calls = spark.range(500_000).selectExpr("'s00_2026-03-03' batch_id", "id src_row", "concat('CG', id div 2) call_id",
                                            *[f"'' {c}" for c in CALL_LOG_COLUMNS[1:]])
    kept = Deduplication(calls).kept()
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert kept.agg(F.count("*"), F.sum(F.col("src_row") % 2)).first()[:] == (250_000, 0)


def test_a_token_is_told_from_its_own_column(spark, small):
    tagged = CallCleaning(Tables(spark, small)).tagged_all()
    names = [*HEAD_FLAGS, *TAIL_FLAGS, "QT-08", "QT-08:DINH_DANG", "QT-08:NOI_DE_XUAT", "QT-08:NGOAI_DS", "QT-09:HOP_LE", "QT-09:GAN_CO"]
    differing = tagged.agg(*[F.count_if(~has_token(t).eqNullSafe(F.array_contains("rules", t))) for t in names]).first()
    assert set(differing) == {0}
