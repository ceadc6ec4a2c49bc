"""Raw export readers: CSV batches with line numbers, plain-text lines, date ranges."""

import datetime as dt

import pytest

from switchyard.sources.files import MissingColumnsError, day_paths, days_without_file, export_cells, export_files, read_batches, read_lines, split_lines
from switchyard.sources.tables import CALL_LOG_COLUMNS

HEADER = ",".join(CALL_LOG_COLUMNS)


def write(path, lines, bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_read_batches_numbers_lines_per_file(spark, scratch):
    # Made-up call rows for the test only.
    row = 'CG{0:06d},2026-03-03 10:00:00,OUT,EXT000101,OB-XE,BH-XE,KH12345,10,60,0,20,CONNECTED,"chốt, ""gấp""",'
    write(f"{scratch}/call_log_s00_2026-03-03.csv", [HEADER] + [row.format(i) for i in range(3)], bom=True)
    write(f"{scratch}/call_log_s01_2026-03-03.csv", [HEADER, row.format(7), "CG000008,,,,,,,,,,,,,"])
    df = read_batches(spark, f"{scratch}/call_log_*.csv")
    got = sorted((r.batch_id, r.src_row, r.call_id, r.note, r.started_at) for r in df.collect())
    assert [g[:3] for g in got] == [
        ("s00_2026-03-03", 2, "CG000000"), ("s00_2026-03-03", 3, "CG000001"), ("s00_2026-03-03", 4, "CG000002"),
        ("s01_2026-03-03", 2, "CG000007"), ("s01_2026-03-03", 3, "CG000008"),
    ]
    assert got[0][3] == 'chốt, "gấp"' and got[-1][4] == ""


def test_read_batches_requires_columns(spark, scratch):
    write(f"{scratch}/call_log_x.csv", ["call_id,started_at", "CG000001,2026-03-03 10:00:00"])
    with pytest.raises(MissingColumnsError, match="direction"):
        read_batches(spark, f"{scratch}/call_log_x.csv")


def test_read_lines(spark, scratch):
    write(f"{scratch}/a.log", ["first", "second", "third"])
    got = [(r.line_no, r.text) for r in read_lines(spark, f"{scratch}/a.log").orderBy("line_no").collect()]
    assert got == [(1, "first"), (2, "second"), (3, "third")]


def test_day_paths():
    paths = day_paths("/in", dt.date(2026, 3, 28), dt.date(2026, 3, 29))
    assert [d for d, _ in paths] == [dt.date(2026, 3, 28), dt.date(2026, 3, 29)]
    assert paths[0][1] == "/in/call_log_*_2026-03-28.csv"
    with pytest.raises(ValueError):
        day_paths("/in", dt.date(2026, 3, 29), dt.date(2026, 3, 28))


def test_columns_are_found_by_each_files_own_header(spark, scratch):
    # Made-up cells: every column's value names its column.
    turned = [*CALL_LOG_COLUMNS[5:], "extra", *CALL_LOG_COLUMNS[:5]]
    write(f"{scratch}/call_log_s00_2026-03-03.csv", [HEADER, ",".join(CALL_LOG_COLUMNS)])
    write(f"{scratch}/call_log_s01_2026-03-03.csv", [",".join(turned), ",".join(turned), '"a\nb"' + "," * 14], bom=True)
    got = {(r.batch_id, r.src_row): [r[c] for c in CALL_LOG_COLUMNS] for r in read_batches(spark, f"{scratch}/call_log_*.csv").collect()}
    assert got["s00_2026-03-03", 2] == got["s01_2026-03-03", 2] == list(CALL_LOG_COLUMNS)
    assert got["s01_2026-03-03", 3][5] == "a\nb" and len(got) == 3


def test_a_later_file_without_a_column_is_named(spark, scratch):
    write(f"{scratch}/call_log_a.csv", [HEADER])
    write(f"{scratch}/call_log_b.csv", [HEADER.replace("note,", ""), "CG000001"])
    with pytest.raises(Exception, match="call_log_b.csv: missing columns: note"):
        read_batches(spark, f"{scratch}/call_log_*.csv").collect()


def test_days_without_file(spark, scratch):
    for name in ("s00_2026-03-01", "s00_2026-03-03", "s01_2026-03-02"):
        write(f"{scratch}/call_log_{name}.csv", [HEADER])
    files = export_files(spark, scratch)
    missing = days_without_file(files, dt.date(2026, 3, 1), dt.date(2026, 3, 3))
    assert {(r.site, r.run_date.day) for r in missing.collect()} == {("s00", 2), ("s01", 1), ("s01", 3)}


def test_every_line_end_splits(spark):
    texts = ["a\r\nb\rc\n\nd", "", None, "\n", "x ", "\x0b\x0c\x1c\x1d\x1e\x85 end", " no end "]
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_name string, content string")
    got = sorted((int(r.file_name), r.line_no, r.text) for r in split_lines(files).collect())
    assert got == [(i, n, line) for i, t in enumerate(texts) for n, line in enumerate((t or "").splitlines(), 1)]


def test_export_records_are_not_taken_for_malformed(spark, scratch):
    # Spark raises and catches an error for each malformed record, which takes far longer than reading it.
    write(f"{scratch}/call_log_s00_2026-03-03.csv", [HEADER, ",".join(CALL_LOG_COLUMNS)])
    strict = export_cells(spark.read).option("mode", "FAILFAST").csv(scratch)
    assert [r[:14] for r in strict.drop("_unread").collect()] == [CALL_LOG_COLUMNS] * 2
