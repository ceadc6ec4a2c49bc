"""Anonymisation and personal-data discovery over whole tables.

Per-cell rules become column expressions: keyed tokens keep tables joinable,
numbered aliases replace person names (numbered without a single-task window),
and free text is scanned by the detectors of :mod:`switchyard.functions.pii`
after known names are replaced. The alias map is a table that later runs
continue, never renumber.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from switchyard.functions.names import name_replacer
from switchyard.functions.pii import (
    DEFAULT_SCAN,
    DETECTORS,
    generalize_date_text,
    mask,
    redact,
    scrub,
    token,
)
from switchyard.functions.text import identity_key, is_blank, nfc, strip_ws
from switchyard.operators.ordering import running_total

ALIAS_PREFIX = "Agent"
MIN_NAME_CHARS = 4


def _alias(prefix: str, n: Column) -> Column:
    return F.concat(F.lit(prefix + "_"), F.format_string("%03d", n.cast("int")))


def name_keys(people: DataFrame, name_col: str = "full_name", order_col: str = "employee_id") -> DataFrame:
    """Distinct non-blank name keys with the first ``order_col`` carrying each
    and that row's NFC-trimmed spelling."""
    keyed = people.filter(~is_blank(F.col(name_col))).select(
        F.col(order_col).alias("_first"), identity_key(F.col(name_col)).alias("key"),
        strip_ws(nfc(F.col(name_col))).alias("_spelling"),
    )
    return keyed.groupBy("key").agg(F.min("_first").alias("first_seen"), F.min_by("_spelling", "_first").alias("spelling"))


def alias_map(people: DataFrame, prefix: str = ALIAS_PREFIX, name_col: str = "full_name",
              order_col: str = "employee_id") -> DataFrame:
    """(prefix, key, alias, spelling, is_new) numbered 1, 2, … in first-seen order."""
    keys = name_keys(people, name_col, order_col)
    numbered = running_total(keys, [], [F.col("first_seen"), F.col("key")], None, "_n")
    return numbered.select(
        F.lit(prefix).alias("prefix"), "key", _alias(prefix, F.col("_n")).alias("alias"), "spelling",
        F.lit(True).alias("is_new"),
    )


def update_alias_map(saved: DataFrame, people: DataFrame, prefix: str = ALIAS_PREFIX,
                     name_col: str = "full_name", order_col: str = "employee_id") -> DataFrame:
    """Merge new names into a saved map: saved keys keep their alias, new keys
    continue the numbering after the saved maximum in first-seen order. Aliases
    saved under other prefixes stay as they are."""
    others = saved.filter(F.col("prefix") != prefix).select("prefix", "key", "alias", "spelling", F.lit(False).alias("is_new"))
    saved = saved.filter(F.col("prefix") == prefix)
    keys = name_keys(people, name_col, order_col)
    top = saved.agg(F.max(F.regexp_extract("alias", r"_([0-9]+)$", 1).cast("bigint")).alias("m")).first()["m"] or 0
    new = keys.join(saved.select("key"), "key", "left_anti")
    numbered = running_total(new, [], [F.col("first_seen"), F.col("key")], None, "_n")
    added = numbered.select(
        F.lit(prefix).alias("prefix"), "key", _alias(prefix, F.col("_n") + F.lit(top)).alias("alias"), "spelling",
        F.lit(True).alias("is_new"),
    )
    kept = saved.select("prefix", "key", "alias", F.col("spelling").alias("_saved_spelling")).join(
        keys.select("key", "spelling"), "key", "left"
    ).select("prefix", "key", "alias", F.coalesce("spelling", "_saved_spelling").alias("spelling"), F.lit(False).alias("is_new"))
    return kept.unionByName(added).unionByName(others)


def pseudonymize(people: DataFrame, aliases: DataFrame, name_col: str = "full_name", out: str = "alias") -> DataFrame:
    """Each row's alias by its name key; blank names keep their value."""
    k = people.withColumn("_key", identity_key(F.col(name_col)))
    j = k.join(aliases.select(F.col("key").alias("_key"), F.col("alias").alias("_alias")), "_key", "left")
    return j.withColumn(out, F.when(is_blank(F.col(name_col)), F.col(name_col)).otherwise(F.col("_alias"))).drop("_key", "_alias")


def known_names(people: DataFrame, aliases: DataFrame, name_col: str = "full_name") -> DataFrame:
    """(name, alias): every NFC-trimmed spelling of at least four characters."""
    spelled = people.filter(~is_blank(F.col(name_col))).select(
        strip_ws(nfc(F.col(name_col))).alias("name"), identity_key(F.col(name_col)).alias("key")
    )
    return (
        spelled.filter(F.length("name") >= MIN_NAME_CHARS)
        .join(aliases.select("key", "alias"), "key", "inner")
        .select("name", "alias")
        .distinct()
    )


def with_names_replaced(df: DataFrame, text_col: str, replacer: Callable[[Column], Column], out: str, count: str) -> DataFrame:
    """Replace known names in ``text_col``, longest first (ties in code-point
    order), each on the previous result; counts replacements. ``replacer`` comes
    from :func:`switchyard.functions.names.name_replacer`."""
    found = df.withColumn("_nr", replacer(F.col(text_col)))
    return found.withColumns({out: F.col("_nr.text"), count: F.col("_nr.n")}).drop("_nr")


def with_scan(df: DataFrame, text_col: str, out: str, detectors=DEFAULT_SCAN, hits_prefix: str = "hits_") -> DataFrame:
    """Run the detectors in order, each stage its own projection, adding
    ``out`` and one ``<hits_prefix><DETECTOR>`` count per stage."""
    cur = text_col
    stage_cols = []
    for d in detectors:
        new, h = scrub(F.col(cur), d)
        name = f"_stage_{d}"
        df = df.withColumns({name: new, f"{hits_prefix}{d}": h})
        stage_cols.append(name)
        cur = name
    return df.withColumn(out, F.col(cur)).drop(*stage_cols)


def scrub_texts(df: DataFrame, text_col: str, names: DataFrame | None, out: str = "text_out", detectors=DEFAULT_SCAN) -> DataFrame:
    """Known names first (when given), then the detectors. Adds ``out``,
    ``hits`` (detector replacements) and per-stage ``hits_*`` columns."""
    src = text_col
    if names is not None:
        df = with_names_replaced(df, text_col, name_replacer(names), "_named", "hits_NAME")
        src = "_named"
    else:
        df = df.withColumn("hits_NAME", F.lit(0).cast("bigint"))
    df = with_scan(df, src, out, detectors)
    total = sum((F.coalesce(F.col(f"hits_{d}"), F.lit(0)) for d in detectors), F.lit(0))
    df = df.withColumn("hits", F.when(F.col(text_col).isNull(), F.lit(0)).otherwise(total).cast("bigint"))
    return df.drop("_named") if names is not None else df


def column_profile(df: DataFrame, table: str, order: list[str], sample: int = 2000) -> DataFrame:
    """Share of sampled non-blank values per column that contain an e-mail,
    phone number or citizen ID, in percent rounded half-to-even to 0.1."""
    first = df.orderBy(*order).limit(sample)
    cells = first.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in df.columns])).alias("c")
    ).select("c.column_name", "c.v").filter(F.col("v").isNotNull() & (strip_ws(F.col("v")) != ""))
    dets = ("EMAIL", "PHONE", "CCCD")
    agg = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("checked"), *[F.count_if(F.col("v").rlike(DETECTORS[d])).alias(d) for d in dets]
    )
    long = agg.unpivot(["column_name", "checked"], list(dets), "detector", "_hits")
    return long.select(
        F.lit(table).alias("source_table"), "column_name", "detector", "checked",
        F.bround(F.col("_hits") * 100.0 / F.col("checked"), 1).alias("hit_pct"),
    )


# Column-name hints per suggested method, checked in this order (a hint matches
# when it equals the lower-cased column name or occurs inside it).
NAME_HINTS = (
    ("pseudonym", ("ho_ten", "hoten", "ten", "name", "full_name", "khach_hang_ten", "nguoi_lien_he")),
    ("mask", ("sdt", "so_dien_thoai", "dien_thoai", "phone", "mobile", "tel",
              "cccd", "cmnd", "so_giay_to", "stk", "so_tai_khoan", "account_no")),
    ("redact", ("email", "dia_chi", "address", "ip")),
    ("year", ("ngay_sinh", "dob", "birth")),
    ("token", ("ma_nv", "ma_nhan_vien", "employee_id", "ma_tong_dai", "ma_agent",
               "ma_khach_hang", "customer_id", "user_id")),
    ("month", ("ngay_vao_lam", "hire_date")),
)


def _hint_match(name: Column) -> Column:
    expr = F.lit(None).cast("struct<method:string,hint:string>")
    for method, hints in reversed(NAME_HINTS):
        for h in reversed(hints):
            expr = F.when((name == h) | name.contains(h), F.struct(F.lit(method).alias("method"), F.lit(h).alias("hint"))).otherwise(expr)
    return expr


def suggest_policy(columns: DataFrame, profile: DataFrame) -> DataFrame:
    """Suggested method per column name from name hints, else from hit rates.

    ``columns`` is (source_table, table_order, column_name); ``profile`` is the
    output of :func:`column_profile` for those tables.
    """
    prio = F.when(F.col("detector") == "EMAIL", 3).when(F.col("detector") == "PHONE", 2).otherwise(1)
    top = profile.groupBy("source_table", "column_name").agg(
        F.max_by(F.struct("detector", "hit_pct"), F.struct(F.col("hit_pct"), prio)).alias("_top")
    )
    n = F.lower(F.col("column_name"))
    c = columns.withColumn("_h", _hint_match(n)).join(top, ["source_table", "column_name"], "left")
    pct, det = F.col("_top.hit_pct"), F.col("_top.detector")
    from_profile = (
        F.when(pct >= 50, F.when(det == "EMAIL", F.lit("redact")).otherwise(F.lit("mask")))
        .when(pct > 0, F.lit("scan"))
    )
    method = F.coalesce(F.col("_h.method"), from_profile)
    stem = F.regexp_replace(F.upper(F.regexp_replace(n, r"^(ma_|so_|id_)", "")), "[^A-Z]", "")
    prefix = F.when(method.isin("token", "pseudonym"), F.when(stem == "", F.lit("ID")).otherwise(F.substring(stem, 1, 8)))
    s = c.select(
        "column_name", "source_table", "table_order", method.alias("method"), prefix.alias("prefix"),
        F.when(method == "mask", F.lit(3)).cast("int").alias("keep_last"), F.col("_h.hint").alias("hint"),
    ).filter(F.col("method").isNotNull())
    return s.groupBy("column_name").agg(
        F.min_by(F.struct("source_table", "method", "prefix", "keep_last", "hint"), "table_order").alias("s")
    ).select("column_name", "s.*")


# -- column policy -----------------------------------------------------------------------

KEEP, SCAN = "keep", "scan"
METHODS = ("pseudonym", "token", "mask", "redact", "year", "month", "drop", KEEP, SCAN)


def apply_policy(df: DataFrame, table: str, policy: dict[str, dict], secret: str, aliases: DataFrame,
                 replacer: Callable[[Column], Column], auto_scan: bool = True, detectors=DEFAULT_SCAN) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Anonymise one table. Returns (anonymised rows, change report, scan hits).

    Pseudonym columns are resolved first (their aliases come from ``aliases``),
    listed columns get their method, and unlisted text columns are scanned
    unless ``auto_scan`` is off. An unknown method is an error.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    methods = {}
    for c in df.columns:
        rule = policy.get(c)
        if rule is None:
            methods[c] = SCAN if (auto_scan and c in text_cols) else KEEP
        else:
            if rule["method"] not in METHODS:
                raise ValueError(f"unknown anonymisation method {rule['method']!r} for {table}.{c}")
            methods[c] = rule["method"]
    work = df
    for c, m in methods.items():
        if m == "pseudonym":
            work = pseudonymize(work, aliases, c, f"_new_{c}")
    scanned = [c for c, m in methods.items() if m == SCAN]
    hits = []
    for c in scanned:
        work = with_names_replaced(work, c, replacer, f"_named_{c}", f"_hn_{c}")
        work = with_scan(work, f"_named_{c}", f"_new_{c}", detectors, f"_h_{c}_")
        hits.append((c, f"_hn_{c}", [f"_h_{c}_{d}" for d in detectors]))
    exprs = {}
    for c, m in methods.items():
        rule = policy.get(c, {})
        col = F.col(f"`{c}`")
        if m == "token":
            exprs[c] = token(col, secret, rule.get("prefix", "ID"), rule.get("normalize", True))
        elif m == "mask":
            exprs[c] = mask(col, rule.get("keep_last", 4))
        elif m == "redact":
            exprs[c] = redact(col, rule.get("text", "[REDACTED]"))
        elif m in ("year", "month"):
            fmt = "yyyy" if m == "year" else "yyyy-MM"
            if isinstance(df.schema[c].dataType, StringType):
                exprs[c] = generalize_date_text(col, fmt)
            else:
                exprs[c] = F.date_format(col, fmt)
        elif m in ("pseudonym", SCAN):
            exprs[c] = F.col(f"_new_{c}")
    outputs = {c: e.alias(f"_out_{c}") for c, e in exprs.items()}
    work = work.select("*", *outputs.values())
    kept_cols = [c for c, m in methods.items() if m != "drop"]
    result = work.select(*[F.col(f"_out_{c}").alias(c) if c in exprs else F.col(f"`{c}`") for c in kept_cols])
    reported = [c for c, m in methods.items() if m not in (KEEP,)]
    changed = {
        c: F.count_if(~F.col(f"`{c}`").cast("string").eqNullSafe(F.col(f"_out_{c}"))) for c in reported if c in exprs
    }
    summary = work.agg(F.count(F.lit(1)).alias("_rows"), *[v.alias(f"_chg_{c}") for c, v in changed.items()],
                       *[F.sum(F.coalesce(F.col(h), F.lit(0))).alias(f"_sum{h}") for _, hn, hs in hits for h in [hn, *hs]])
    report_rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(methods[c]).alias("method"),
                 (F.col("_rows") if methods[c] == "drop" else F.col(f"_chg_{c}")).alias("changed"))
        for c in reported
    ]
    report = summary.select(F.explode(F.array(*report_rows)).alias("r"), "_rows").select(
        F.lit(table).alias("source_table"), "r.column_name", "r.method", F.col("_rows").alias("n_rows"), "r.changed"
    ).filter((F.col("method") != SCAN) | (F.col("changed") > 0)) if report_rows else summary.limit(0).select(
        F.lit(table).alias("source_table"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("method"), F.col("_rows").alias("n_rows"), F.lit(0).cast("bigint").alias("changed"))
    hit_rows = [F.struct(F.lit("NAME").alias("detector"), F.col(f"_sum{hn}").alias("hits")) for _, hn, _ in hits] + [
        F.struct(F.lit(d).alias("detector"), F.col(f"_sum{h}").alias("hits"))
        for _, _, hs in hits for d, h in zip(detectors, hs)
    ]
    if hit_rows:
        scan_hits = summary.select(F.explode(F.array(*hit_rows)).alias("h")).groupBy("h.detector").agg(
            F.sum("h.hits").cast("bigint").alias("hits")
        ).select(F.lit(table).alias("source_table"), "detector", "hits")
    else:
        scan_hits = summary.limit(0).select(F.lit(table).alias("source_table"), F.lit("").alias("detector"), F.lit(0).cast("bigint").alias("hits"))
    return result, report, scan_hits


def profile_and_hits_detectors() -> tuple[str, ...]:
    return ("NAME", *DEFAULT_SCAN)
