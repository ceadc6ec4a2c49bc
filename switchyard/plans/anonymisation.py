"""The anonymisation job over the HR and workforce tables.

The alias map continues that of earlier runs into the same folder and is written
before any table uses it, so that nobody's alias ever changes. Each table is
then anonymised by its column policy and written, with a change report and
the detector hit counts keyed by run.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.names import name_replacer
from switchyard.functions.pii import DEFAULT_SCAN, check_detectors, token
from switchyard.operators import privacy
from switchyard.session import materialize
from switchyard.sources.files import read_raw_csv, split_lines, whole_files
from switchyard.sources.tables import Tables
from switchyard.sources.written_files import write_files

# Where the tokenisation secret comes from: this setting, or else this environment variable.
SECRET_SETTING = "spark.switchyard.pii.secret"
SECRET_VARIABLE = "SWITCHYARD_PII_SECRET"

WORKFORCE_TABLES = ("staff", "extension_map", "leave_requests", "badge_scans", "shift_roster")

# Column policy of the workforce tables; columns not listed are scanned when
# they hold text, else kept.
POLICY = {
    "full_name": {"method": "pseudonym", "prefix": privacy.ALIAS_PREFIX},
    "employee_id": {"method": "token", "prefix": "NV"},
    "agent_id": {"method": "token", "prefix": "EXT"},
    "phone": {"method": "mask", "keep_last": 3},
    "email": {"method": "redact"},
    "birth_date": {"method": "year"},
    "hire_date": {"method": "month"},
    "address": {"method": "drop"},
    **{c: {"method": "keep"} for c in ("team", "project", "contract", "link_status", "shift_code", "device",
                                       "shift_date", "scanned_at", "submitted_at", "hours")},
}


def secret_of(spark: SparkSession) -> str:
    """The session's tokenisation secret; without one, anybody could undo the tokens by guessing, so there is no default."""
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise ValueError(f"set {SECRET_SETTING} or {SECRET_VARIABLE} to a secret of your own")
    return secret


def _latest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest complete alias map under ``path``; 0 without any."""
    complete = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = complete.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(complete)
    return max((int(f.getPath().getParent().getName().removeprefix("version-")) for f in found or []), default=0)


def saved_aliases(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete alias map under ``path``, if there is any."""
    version = _latest_version(spark, path)
    return spark.read.parquet(f"{path}/version-{version:06d}") if version else None


def continued_aliases(spark: SparkSession, people: DataFrame, path: str) -> DataFrame:
    """The alias map at ``path`` with the new names of ``people`` added, saved there before it is used.

    Every map is written beside the earlier ones and counts only once it is
    complete, so a run that fails leaves the last good map in use.
    """
    saved = saved_aliases(spark, path)
    aliases = privacy.alias_map(people) if saved is None else privacy.update_alias_map(saved, people)
    aliases.write.mode("overwrite").parquet(f"{path}/version-{_latest_version(spark, path) + 1:06d}")
    return saved_aliases(spark, path)


def run_anonymisation(spark: SparkSession, tables: Tables, out_dir: str, secret: str,
                      policy: dict = POLICY, names_from: tuple[tuple[str, str], ...] = (("staff", "full_name"),)) -> dict[str, str]:
    """Anonymise the workforce tables into ``out_dir``; returns the written paths."""
    out = out_dir.rstrip("/")
    run_id = uuid.uuid4().hex[:12]
    people = None
    for table, col in names_from:
        part = tables[table].select(F.col(col).alias("full_name"), F.col("employee_id"))
        people = part if people is None else people.unionByName(part)
    aliases_path = f"{out}/alias_map"
    aliases = continued_aliases(spark, people, aliases_path).where(F.col("prefix") == privacy.ALIAS_PREFIX)
    replacer = name_replacer(privacy.known_names(people, aliases))
    reports, hits, paths = [], [], {"alias_map": aliases_path}
    for t in WORKFORCE_TABLES:
        df = tables[t]
        anon, report, scan_hits = privacy.apply_policy(df, t, policy, secret, aliases, replacer)
        paths[t] = f"{out}/tables/{t}"
        anon.write.mode("overwrite").parquet(paths[t])
        reports.append(report)
        hits.append(scan_hits)
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    scan = hits[0]
    for h in hits[1:]:
        scan = scan.unionByName(h)
    paths["change_report"] = f"{out}/change_report"
    paths["scan_hits"] = f"{out}/scan_hits"
    report.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(paths["change_report"])
    scan.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(paths["scan_hits"])
    paths["run_id"] = run_id
    return paths


# Suffixes of the files that are scanned as text, and of those that are tables.
TEXT_SUFFIX = r"(?i)\.(txt|log|md|json)\z"
TABLE_SUFFIX = r"(?i)\.csv\z"
FILE_REPORT = "file_name string, out_name string, n_rows long, names_replaced long, hits long, skipped boolean"


def _out_name(name):
    return F.regexp_replace(name, r"(\.[^.]*)\z", "_anon$1")


def scanned_texts(files: DataFrame, names: DataFrame, detectors=DEFAULT_SCAN) -> DataFrame:
    """(file_name, content, n_rows, names_replaced, hits) of text files (file_name, content), scanned line by line.

    Lines are scanned by all tasks and put together again per file, each with its own line end.
    """
    lines = privacy.scrub_texts(split_lines(files), "text", names, "line_out", detectors)
    parts = F.array_sort(F.collect_list(F.struct("line_no", F.concat("line_out", "line_end").alias("line"))))
    found = lines.groupBy("file_name").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "").alias("content"), F.count("*").alias("n_rows"),
                                           F.sum("hits_NAME").alias("names_replaced"), F.sum("hits").alias("hits"))
    zero = F.lit(0).cast("long")
    return files.select("file_name").join(found, "file_name", "left").select(
        "file_name", F.coalesce("content", F.lit("")).alias("content"), *[F.coalesce(c, zero).alias(c) for c in ("n_rows", "names_replaced", "hits")])


def anonymise_folder(spark: SparkSession, folder: str, out_dir: str, secret: str, detectors=DEFAULT_SCAN, policy: dict = POLICY) -> str:
    """Write an anonymised copy of every table and text file of ``folder``, and a report row per file; returns the report's path.

    Headed CSV files follow the column ``policy``; text files are scanned line
    by line. Copies keep their input's format, with ``_anon`` before the suffix:
    ``files/`` holds texts under their names, and each table as a folder of
    headed CSV parts. Files of other kinds are reported as skipped. Names are
    collected from all tables first, and the alias map under ``out_dir`` is
    continued. The inputs are only read.
    """
    if not secret:
        raise ValueError("a tokenisation secret is required")
    check_detectors(detectors)
    out = out_dir.rstrip("/")
    listed = whole_files(spark, folder)
    paths = {r.file_name: r.path for r in listed.where(F.col("file_name").rlike(TABLE_SUFFIX)).select("file_name", "path").collect()}
    tables = {name: read_raw_csv(spark, path, multi_line=True) for name, path in sorted(paths.items())}
    named = [t.select("full_name", "employee_id") for t in tables.values() if {"full_name", "employee_id"} <= set(t.columns)]
    people = reduce(DataFrame.unionByName, named) if named else spark.createDataFrame([], "full_name string, employee_id string")
    aliases = continued_aliases(spark, people, f"{out}/alias_map").where(F.col("prefix") == privacy.ALIAS_PREFIX)
    names = materialize(privacy.known_names(people, aliases))
    replacer, reports = name_replacer(names), []
    for name, table in tables.items():
        copy, _, hits = privacy.apply_policy(table, name, policy, secret, aliases, replacer, detectors=detectors)
        out_name = name[: -len(".csv")] + "_anon" + name[-len(".csv") :]
        copy.write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", "").csv(f"{out}/files/{out_name}")
        found = {r.detector: r.hits for r in hits.collect()}
        names_replaced = found.pop("NAME", 0)
        reports.append((name, out_name, table.count(), names_replaced, sum(found.values()), False))
    is_text = F.col("file_name").rlike(TEXT_SUFFIX)
    texts = materialize(scanned_texts(listed.where(is_text).select("file_name", F.col("content").cast("string").alias("content")), names, detectors))
    write_files(texts.select(_out_name(F.col("file_name")).alias("name"), "content"), f"{out}/files")
    report = texts.select("file_name", _out_name(F.col("file_name")).alias("out_name"), "n_rows", "names_replaced", "hits", F.lit(False).alias("skipped"))
    others = listed.where(~is_text & ~F.col("file_name").rlike(TABLE_SUFFIX)).select("file_name", F.lit(True).alias("skipped"))
    report = report.unionByName(spark.createDataFrame(reports, FILE_REPORT)).unionByName(others, allowMissingColumns=True)
    report.write.mode("overwrite").parquet(f"{out}/file_report")
    return f"{out}/file_report"


def release_staff(spark: SparkSession, staff: DataFrame, alias_path: str, secret: str) -> DataFrame:
    """The HR list for release: tokens for ids, aliases for names, hire months; team and project as they are.

    The alias map at ``alias_path`` is continued and saved first, so that people keep their aliases from one release to the next.
    """
    if not secret:
        raise ValueError("a tokenisation secret is required")
    aliases = continued_aliases(spark, staff, alias_path).where(F.col("prefix") == privacy.ALIAS_PREFIX)
    named = privacy.pseudonymize(staff, aliases)
    return named.select(token(F.col("employee_id"), secret, "NV").alias("employee_id"), F.col("alias").alias("full_name"),
                        token(F.col("agent_id"), secret, "EXT").alias("agent_id"), "team", "project", F.date_format("hire_date", "yyyy-MM").alias("hire_month"))
