"""Raw export files: headed CSV call logs, plain-text files, and date ranges of daily files.

Call-log files arrive one per site and day. The file is the unit of
deduplication, so every row is tagged with its batch (the file stem without the
``call_log_`` prefix) and its line number in the file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from switchyard.sources.tables import CALL_LOG_COLUMNS


class MissingColumnsError(ValueError):
    """The input lacks columns that the cleaning requires."""


def require_columns(df: DataFrame, required=CALL_LOG_COLUMNS) -> DataFrame:
    """Fail, naming them, when any required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError("missing columns: " + ", ".join(missing))
    return df


def batch_of(path: Column) -> Column:
    """The batch name of an input file: its stem without a ``call_log_`` prefix."""
    stem = F.regexp_extract(path, r"([^/]+?)(?:\.[^./]*)?$", 1)
    return F.regexp_replace(stem, r"^call_log_", "")


def read_raw_csv(spark: SparkSession, paths, multi_line: bool = False) -> DataFrame:
    """Headed UTF-8 CSV (an optional byte-order mark is skipped) read with every
    column as text. Missing cells are empty strings, never nulls, so that ``NA``
    and similar tokens stay text and blanks compare as ``""``."""
    df = _csv(spark.read, multi_line).option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(paths)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def _csv(reader: DataFrameReader | DataStreamReader, multi_line: bool):
    return (
        reader.option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


# Columns read per export file; a file with more is refused.
MAX_COLUMNS = 64


def _named_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raw records (file, delivered, cells by position) as rows with named columns and record numbers.

    A file is read by one task from start to end, so its first record is its
    header, and numbering it takes no shuffle.
    """
    current, places, record = None, [], 1
    for batch in batches:
        files = batch.column(0)
        begins = [0, *(np.flatnonzero(pc.not_equal(files[1:], files[:-1])) + 1)] if len(batch) else []
        for begin, end in pairwise([*begins, len(batch)]):
            part = batch.slice(begin, end - begin)
            if files[begin].as_py() != current:
                current, record = files[begin].as_py(), 1
                header = [(c[0].as_py() or "").lstrip("\ufeff").strip('"') for c in part.columns[2:]]
                missing = [c for c in CALL_LOG_COLUMNS if c not in header]
                if missing:
                    raise MissingColumnsError(f"{current}: missing columns: {', '.join(missing)}")
                if header[-1]:
                    raise ValueError(f"{current}: more than {MAX_COLUMNS} columns")
                places = [2 + header.index(c) for c in CALL_LOG_COLUMNS]
                part = part.slice(1)
            numbers = np.arange(record + 1, record + 1 + len(part))
            record += len(part)
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(numbers), *(pc.fill_null(part.column(i), "") for i in places)],
                                             ["file", "delivered", "src_row", *CALL_LOG_COLUMNS])


_CELLS = [f"_c{i}" for i in range(MAX_COLUMNS + 1)]
# The last column is never selected. Spark then picks cells by position and fills up short records;
# it would otherwise raise and catch an error for every record with fewer cells than the schema.
_CELL_SCHEMA = ", ".join(f"{c} string" for c in [*_CELLS, "_unread"])


def export_cells(reader: DataFrameReader | DataStreamReader):
    """The reader of export files' records as cells by position."""
    return _csv(reader, multi_line=True).option("columnPruning", True).schema(_CELL_SCHEMA)


def _export_rows(records: DataFrame) -> DataFrame:
    """(batch_id, file, delivered, src_row and the raw columns) from positional CSV records of export files."""
    source = records.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("delivered"), *_CELLS)
    rows = source.mapInArrow(_named_rows, "file string, delivered timestamp, src_row long, " + ", ".join(f"{c} string" for c in CALL_LOG_COLUMNS))
    return rows.select(batch_of(F.col("file")).alias("batch_id"), "file", "delivered", "src_row", *CALL_LOG_COLUMNS)


def read_batches(spark: SparkSession, paths) -> DataFrame:
    """Call-log export files as (batch_id, src_row and the raw columns), every file its own batch.

    Columns are found by each file's own header, so files may order them
    differently; other columns are left out. src_row is the record's number in
    its file, the first being 2; line breaks inside a cell don't count. A file
    that lacks required columns fails the read, named with them: here if it is
    the first one, else as soon as it is read.
    """
    require_columns(read_raw_csv(spark, paths, multi_line=True))
    return _export_rows(export_cells(spark.read).csv(paths)).drop("file", "delivered")


def stream_batches(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    """A stream of the export files that arrive in ``landing`` or folders below it, with the rows of
    :func:`read_batches` and each row's file and the time that was delivered. A file is always read whole."""
    reader = export_cells(spark.readStream).option("maxFilesPerTrigger", files_per_trigger)
    return _export_rows(reader.option("pathGlobFilter", "call_log_*.csv").option("recursiveFileLookup", True).csv(landing))


def whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, path, content: binary) of every file in ``folder``; empty files, which Spark's reader leaves out, have null content."""
    read = spark.read.format("binaryFile").load(folder)
    paths = [(unquote(path).rsplit("/", 1)[-1], unquote(path)) for path in read.inputFiles()]
    listed = spark.createDataFrame(paths, "file_name string, path string")
    return listed.join(read.select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), "content"), "file_name", "left")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, batch_id, site, run_date) of the call-log export files in ``folder``; only the listing is read.
    A file of no bytes counts as none."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "call_log_*.csv").load(folder).select("path", batch_of(F.col("path")).alias("batch_id"))
    name = F.col("batch_id")
    return listed.select("path", "batch_id", F.regexp_extract(name, r"^(.*)_[^_]*$", 1).alias("site"),
                         F.regexp_extract(name, "[^_]*$", 0).try_cast("date").alias("run_date"))


def days_without_file(files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(site, run_date) of every site in ``files`` and date of the inclusive range that has no file."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date")
    return files.select("site").distinct().select("site", days).join(files, ["site", "run_date"], "left_anti")


def day_paths(root: str, start: dt.date, end: dt.date, pattern: str = "call_log_*_{date}.csv") -> list[tuple[dt.date, str]]:
    """The file globs of an inclusive date range of daily exports.

    A reversed range is an error. Each day becomes one glob so that a day with
    no file can be reported while the others are still processed.
    """
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    days = (end - start).days + 1
    return [
        (start + dt.timedelta(d), f"{root.rstrip('/')}/" + pattern.format(date=(start + dt.timedelta(d)).isoformat()))
        for d in range(days)
    ]


# Everything that ends a line of text; a carriage return and line feed together end one.
LINE_END = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"


def split_lines(files: DataFrame, file: str = "file_name", content: str = "content") -> DataFrame:
    """(``file``, line_no, text, line_end) for every line of whole texts, numbered from 1.

    An end at the close of a text opens no further line, and an empty or null
    text has none. The lines are then spread, so that scanning them is shared
    by all tasks even where one file holds most lines.
    """
    lines = F.split(F.col(content), LINE_END, -1)
    # What follows the last end is a line only if there is anything.
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    ends = F.regexp_extract_all(F.col(content), F.lit(LINE_END), 0)
    rows = files.select(file, F.posexplode(F.arrays_zip(lines.alias("text"), ends.alias("line_end"))).alias("line_no", "line"))
    return rows.select(file, (F.col("line_no") + 1).cast("long").alias("line_no"), "line.text", F.coalesce("line.line_end", F.lit("")).alias("line_end")).repartition(
        file, "line_no")


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Plain-text files (``.txt``, ``.log``, ``.md``, ``.json``) as one row per
    line, with the file and its line number starting at 1. Each file is read whole."""
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    return split_lines(files, "file", "value").drop("line_end")
