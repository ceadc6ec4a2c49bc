"""Anonymised copies of a delivery folder, and alias maps that survive a failed run. All names and numbers are made up."""

import csv
import glob
import os

import pytest

from switchyard.plans.anonymisation import anonymise_folder, continued_aliases, release_staff, saved_aliases

TEXTS = {
    "a.log": "Gọi Trần Thị Hoa\r\n0912345678 rồi x@y.vn",
    "b.JSON": '{"note": "Trần Thị Hoa", "old": "123456789"}\n\n',
    "c.md": "",
    "d.html": "Trần Thị Hoa",
    "noend": "Trần Thị Hoa",
}
WANT = {
    "a_anon.log": "Gọi Agent_001\r\n[PHONE] rồi [EMAIL]",
    "b_anon.JSON": '{"note": "Agent_001", "old": "[CMND]"}\n\n',
    "c_anon.md": "",
}
REPORT = {
    ("a.log", "a_anon.log", 3, 1, 2, False), ("b.JSON", "b_anon.JSON", 2, 1, 1, False), ("c.md", "c_anon.md", 0, 0, 0, False),
    ("d.html", None, None, None, None, True), ("noend", None, None, None, None, True), ("staff.csv", "staff_anon.csv", 2, 1, 1, False),
}


@pytest.fixture()
def delivery(scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in TEXTS.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with open(f"{scratch}/in/staff.csv", "w", encoding="utf-8-sig", newline="") as f:
        csv.writer(f).writerows([["employee_id", "full_name", "remark"], ["NV000001", "Trần Thị Hoa", "thay Trần Thị Hoa, 10.0.0.1"], ["NV000002", "", ""]])
    return scratch


def test_every_file_gets_a_copy_or_is_reported(spark, delivery):
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{delivery}/in/*")}
    path = anonymise_folder(spark, f"{delivery}/in", f"{delivery}/out", "made-up secret", ("EMAIL", "PHONE", "CMND", "IP"))
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == REPORT
    for name, text in WANT.items():
        with open(f"{delivery}/out/files/{name}", encoding="utf-8", newline="") as f:
            assert f.read() == text
    rows = {r.full_name: r for r in spark.read.option("header", True).csv(f"{delivery}/out/files/staff_anon.csv").collect()}
    assert rows["Agent_001"].remark == "thay Agent_001, [IP]" and rows["Agent_001"].employee_id.startswith("NV_") and len(rows) == 2
    assert before == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{delivery}/in/*")}


def test_wrong_detectors_and_missing_secrets_fail(spark, delivery):
    with pytest.raises(ValueError, match="FAX"):
        anonymise_folder(spark, f"{delivery}/in", f"{delivery}/out", "made-up secret", ("EMAIL", "FAX"))
    with pytest.raises(ValueError, match="secret"):
        anonymise_folder(spark, f"{delivery}/in", f"{delivery}/out", "")


def people(spark, *names):
    return spark.createDataFrame([(f"NV{i:06d}", n) for i, n in enumerate(names)], "employee_id string, full_name string")


def test_a_failed_write_leaves_the_last_alias_map(spark, scratch):
    continued_aliases(spark, people(spark, "Hoa Mai", "An Lê"), scratch)
    # What a run leaves that is stopped while it writes: a version without the mark of a finished one.
    os.makedirs(f"{scratch}/version-000002")
    with open(f"{scratch}/version-000002/part-0.parquet", "w") as f:
        f.write("half")
    assert {r.alias for r in saved_aliases(spark, scratch).collect()} == {"Agent_001", "Agent_002"}
    again = continued_aliases(spark, people(spark, "Bảo Vy", "an lê", "Hoa Mai"), scratch)
    assert {r.key: r.alias for r in again.collect()} == {"HOAMAI": "Agent_001", "ANLÊ": "Agent_002", "BẢOVY": "Agent_003"}


def test_people_keep_their_aliases_and_tokens_in_later_releases(spark, small, scratch):
    staff = spark.read.parquet(f"{small}/staff.parquet")
    first = {r.employee_id: r for r in release_staff(spark, staff.where("employee_id > 'NV000003'"), scratch, "made-up secret").collect()}
    second = {r.employee_id: r for r in release_staff(spark, staff, scratch, "made-up secret").collect()}
    assert first and len(second) > len(first) and all(second[k] == r for k, r in first.items())
