"""Call-log cleaning rules as composable DataFrame steps.

Each ``with_*`` step adds columns to a frame of raw call-log rows and never
changes the raw text columns; :func:`tag_calls` chains them all. Rule codes
QT-01 to QT-10 and the twelve checks without a repair rule (``CHUA-CO-QT``)
follow the cleaning rule set v1. The lookups are small and joined by broadcast
(see :mod:`switchyard.sources.lookups`); the only shuffle is the aggregate that
finds repeated call IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.config import DEFAULT_RULES, Rules
from switchyard.functions.numbers import whole_number
from switchyard.functions.text import canonical_code, note_key, nz, strip_ws
from switchyard.session import materialize
from switchyard.sources.files import require_columns
from switchyard.sources.lookups import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, Lookups, planned_bytes
from switchyard.sources.tables import CALL_LOG_COLUMNS

LOCAL_TS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOCAL_TS_LENGTH = 19
UTC_TS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DURATIONS = ("wait_s", "talk_s", "hold_s", "acw_s")

# Names of the twelve checks that have no repair rule yet, in report order.
CHECK_NAMES = (
    "ma_cuoc_goi_sai_mau",
    "thoi_diem_sai_dinh_dang",
    "huong_la",
    "huong_hang_doi_du_an_khong_khop",
    "du_an_la",
    "trang_thai_khong_thuoc_huong",
    "ma_khach_hang_sai_mau",
    "thoi_luong_khong_phai_so_nguyen",
    "thoi_gian_cho_bang_0",
    "dam_giu_khi_khong_ket_noi",
    "ma_agent_la",
    "ghi_chu_chua_co_mapping",
)
CHECK_PREFIX = "CHUA-CO-QT:"

CLEAN_COLUMNS = (
    "batch_id", "src_row", "call_id", "local_ts", "call_date", "call_hour", "direction", "project",
    "agent_id", "employee_id", "status", "outcome_l1", "outcome_l2", "talk_s", "hold_s", "acw_s",
    "wait_s", "is_transfer", "is_stuck", "aht_eligible", "rules", "shift_date",
)


def _flag(c: Column) -> Column:
    """A predicate whose null result counts as false."""
    return F.coalesce(c, F.lit(False))


def tokens(pairs) -> Column:
    """An array of the tokens whose condition holds, in the given order. Built
    from conditional one-element arrays so that it stays in generated code
    (``array_compact`` and lambdas are interpreted)."""
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(c, F.lit(False)), F.array(F.lit(t))).otherwise(empty) for c, t in pairs])


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def raw_calls(call_log: DataFrame) -> DataFrame:
    """The raw columns as text with nulls read as ``""``, plus batch and line."""
    require_columns(call_log)
    return call_log.select("batch_id", "src_row", *[nz(c).alias(c) for c in CALL_LOG_COLUMNS])


TEXT_KEYS = {"agent_id": ("agent_raw", canonical_code), "note_key": ("note", note_key)}


def text_keys(df: DataFrame) -> dict[str, DataFrame]:
    """The keys of extensions and notes, worked out once for each different text of ``df``'s
    :func:`raw_calls`: a log repeats few. Texts too many to be sent to every task are left out;
    :func:`tag_calls` works out their keys row by row."""
    found = {}
    for name, (column, key) in TEXT_KEYS.items():
        texts = materialize(df.select(column).distinct().select(F.col(column), key(column).alias(name)))
        if planned_bytes(texts) <= BROADCAST_BYTE_LIMIT:
            # Changes no row. It tells Spark that texts are unique, which then leaves out the join where no key is used.
            found[name] = F.broadcast(texts.dropDuplicates([column]))
    return found


def with_text_keys(df: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Add the keys in ``known``, which :func:`tag_calls` then takes as they are."""
    for name, texts in known.items():
        df = df.join(texts, TEXT_KEYS[name][0], "left")
    return df


def with_local_time(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """QT-02: start text to local wall time.

    Stripped text of the exact shape ``YYYY-MM-DD HH:MM:SS`` is local time;
    ``YYYY-MM-DDTHH:MM:SSZ`` is UTC and gets the offset added. Impossible
    calendar values and any other shape give null. No session time zone is
    involved: the values are zone-less throughout.
    """
    # Text of exactly the local shape's length can have it only without white space around it,
    # so nearly all texts need neither stripping nor the second pattern.
    raw = F.col("started_at")
    df = df.withColumn("_start", F.when(F.length(raw) == LOCAL_TS_LENGTH, raw).otherwise(strip_ws(raw)))
    s = F.col("_start")
    local = F.when(s.rlike(LOCAL_TS_TEXT), s.try_cast("timestamp_ntz"))
    utc = F.when((F.length(s) > LOCAL_TS_LENGTH) & s.rlike(UTC_TS_TEXT), F.substring(s, 1, LOCAL_TS_LENGTH).try_cast("timestamp_ntz"))
    df = df.withColumns({"_local_ts": local, "_utc_ts": utc})
    local_ts = F.coalesce(F.col("_local_ts"), F.timestamp_add("HOUR", F.lit(rules.utc_offset_hours), F.col("_utc_ts")))
    df = df.withColumns({"local_ts": local_ts, "is_utc": F.col("_utc_ts").isNotNull()})
    return df.withColumns(
        {"call_date": F.to_date("local_ts"), "call_hour": F.hour("local_ts").cast("int")}
    ).drop("_start", "_local_ts", "_utc_ts")


def with_durations(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """QT-04, QT-05, QT-06 and the duration checks.

    ``<d>_raw`` is the whole value of each duration text (null when invalid);
    ``<d>_clamped`` sets negatives to 0. Flags compare raw values.
    """
    df = df.withColumns({f"{d}_raw": whole_number(F.col(d)) for d in DURATIONS})
    raw = {d: F.col(f"{d}_raw") for d in DURATIONS}
    connected = F.col("status").isin(*rules.connected_statuses)
    talk, hold, wait = raw["talk_s"], raw["hold_s"], raw["wait_s"]
    cols = {f"{d}_clamped": F.when(raw[d] < 0, F.lit(0).cast("bigint")).otherwise(raw[d]) for d in DURATIONS}
    cols.update(
        {
            "bad_duration": _any([raw[d].isNull() for d in DURATIONS]),
            "zero_talk": _flag(connected & (talk == 0)),
            "negative": _any([_flag(raw[d] < 0) for d in DURATIONS]),
            "stuck": _flag(talk > rules.stuck_limit_s),
            "zero_wait": _flag(wait == 0),
            "talk_not_connected": _flag(~connected & ((talk > 0) | (hold > 0))),
        }
    )
    return df.withColumns(cols)


def with_shift_date(df: DataFrame, night_cutoff_s: int | None) -> DataFrame:
    """QT-07: the date the call's shift started, early-morning and midnight-crossing calls.

    A call before the night cutoff belongs to the previous date. A call whose
    start plus raw wait, talk and hold falls on another date crosses midnight;
    the test is done in seconds of the day, so huge durations cannot overflow.
    """
    ts = F.col("local_ts")
    tod = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    early = _flag(tod < F.lit(night_cutoff_s)) if night_cutoff_s is not None else F.lit(False)
    end_tod = (
        tod.cast("double")
        + F.col("wait_s_raw").cast("double")
        + F.col("talk_s_raw").cast("double")
        + F.col("hold_s_raw").cast("double")
    )
    crosses = _flag((end_tod >= 86400) | (end_tod < 0))
    df = df.withColumns({"early": early, "crosses_midnight": crosses})
    return df.withColumns(
        {
            "shift_date": F.when(F.col("early"), F.date_sub("call_date", 1)).otherwise(F.col("call_date")),
            "qt07": F.col("early") | F.col("crosses_midnight"),
        }
    )


def with_agent(df: DataFrame, lookups: Lookups, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """QT-08 and QT-09: normalise the extension and link it to an employee."""
    if "agent_id" not in df.columns:
        df = df.withColumn("agent_id", canonical_code("agent_raw"))
    df = df.join(lookups.extensions, F.col("agent_id") == F.col("map_agent_id"), "left")
    emp = F.coalesce(F.col("map_employee_id"), F.lit(""))
    agent = F.col("agent_id")
    agent_tokens = tokens([
        ((F.col("agent_raw") != "") & (F.col("agent_raw") != agent), "QT-08:DINH_DANG"),
        ((emp != "") & ~_flag(F.col("map_link_status") == rules.matched_link), "QT-08:NOI_DE_XUAT"),
        ((agent != "") & (emp == ""), "QT-08:NGOAI_DS"),
        ((agent == "") & (F.col("status") == rules.abandoned_status), "QT-09:HOP_LE"),
        ((agent == "") & (F.col("status") != rules.abandoned_status), "QT-09:GAN_CO"),
    ])
    return df.withColumns(
        {
            "employee_id": emp,
            "agent_tokens": agent_tokens,
            "unknown_agent": (agent != "") & F.col("map_agent_id").isNull(),
            "link_status": F.col("map_link_status"),
        }
    ).drop("map_agent_id", "map_employee_id", "map_link_status")


def outcome_l1(status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Level-1 outcome by exact status; unknown statuses give ``""``."""
    expr = F.lit("")
    for code, label in reversed(rules.outcome_l1):
        expr = F.when(status == code, F.lit(label)).otherwise(expr)
    return expr


def with_outcome(df: DataFrame, lookups: Lookups, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Level-1 and level-2 outcomes; level 2 by (note key, raw status)."""
    if "note_key" not in df.columns:
        df = df.withColumn("note_key", note_key("note"))
    df = df.join(
        lookups.outcomes,
        (F.col("note_key") == F.col("oc_note_key")) & (F.col("status") == F.col("oc_status")),
        "left",
    )
    return df.withColumns(
        {
            "outcome_l1": outcome_l1(F.col("status"), rules),
            "unmapped": F.col("oc_note_key").isNull(),
            "outcome_l2": F.coalesce(F.col("oc_outcome_l2"), F.lit(rules.undetermined_outcome)),
        }
    ).drop("oc_note_key", "oc_status", "oc_outcome_l2")


def with_campaign(df: DataFrame, lookups: Lookups, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Direction and project checks, and QT-10 (outbound calls out of hours)."""
    df = df.join(lookups.directions, F.col("direction") == F.col("dir_direction"), "left")
    df = df.join(lookups.projects, F.col("project") == F.col("prj_project"), "left")
    ts = F.col("local_ts")
    tod = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    o, c = F.col("open_s"), F.col("close_s")
    in_hours = F.when(o <= c, (tod >= o) & (tod < c)).otherwise((tod >= o) | (tod < c))
    open_day = F.array_contains(F.col("days"), F.weekday(ts))
    restricted = (F.col("direction") == rules.outbound_direction) & ts.isNotNull() & o.isNotNull()
    known_dir = F.col("dir_direction").isNotNull()
    return df.withColumns(
        {
            "qt10": _flag(restricted & ~(in_hours & open_day)),
            "closed_day": _flag(restricted & ~open_day),
            "unknown_direction": ~known_dir,
            "direction_mismatch": known_dir
            & ((F.col("queue") != F.col("dir_queue")) | (F.col("project") != F.col("dir_project"))),
            "unknown_project": F.col("prj_project").isNull(),
            "status_not_in_direction": known_dir
            & ~_flag(F.array_contains(F.col("dir_statuses"), F.col("status"))),
        }
    ).drop("dir_direction", "dir_queue", "dir_project", "dir_statuses", "prj_project", "open_s", "close_s", "days")


def check_conditions(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """The twelve checks without a repair rule, in report order."""
    return [
        ~F.col("call_id").rlike(rules.call_id_pattern),
        F.col("local_ts").isNull(),
        F.col("unknown_direction"),
        F.col("direction_mismatch"),
        F.col("unknown_project"),
        F.col("status_not_in_direction"),
        ~F.col("customer_id").rlike(rules.customer_id_pattern),
        F.col("bad_duration"),
        F.col("zero_wait"),
        F.col("talk_not_connected"),
        F.col("unknown_agent"),
        F.col("unmapped"),
    ]


def with_checks(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The twelve checks as booleans ``_chk_<i>`` and as an ordered array of names."""
    df = df.withColumns({f"_chk_{i}": c for i, c in enumerate(check_conditions(rules))})
    return df.withColumn("checks", tokens([(F.col(f"_chk_{i}"), n) for i, n in enumerate(CHECK_NAMES)]))


# The flag behind each token of the rule trail, in its order. Tokens of QT-08 and QT-09 lie between the two, in ``agent_tokens``.
HEAD_FLAGS = {"QT-02": "is_utc", "QT-03": "is_transfer", "QT-04": "zero_talk", "QT-05": "negative", "QT-06": "stuck", "QT-07": "qt07"}
TAIL_FLAGS = {"QT-10": "qt10"} | {CHECK_PREFIX + n: f"_chk_{i}" for i, n in enumerate(CHECK_NAMES)}


def with_rules(df: DataFrame) -> DataFrame:
    """The rule trail: fired tokens in the fixed order QT-02 … QT-10, then checks."""
    head, tail = (tokens([(F.col(flag), t) for t, flag in flags.items()]) for flags in (HEAD_FLAGS, TAIL_FLAGS))
    return df.withColumn("rules", F.concat(head, F.col("agent_tokens"), tail))


def has_token(token: str) -> Column:
    """Whether a tagged row's rule trail holds ``token``, told from the rule's own column, so that
    rows can be picked before the other rules and checks are worked out."""
    flag = (HEAD_FLAGS | TAIL_FLAGS).get(token)
    return _flag(F.col(flag)) if flag else F.array_contains("agent_tokens", token)


def with_transfer(df: DataFrame) -> DataFrame:
    """QT-03: a non-blank parent call ID marks a transfer leg."""
    parent = F.col("parent_call_id")
    return df.withColumn("is_transfer", (parent != "") & (strip_ws(parent) != ""))


def with_aht_eligibility(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows that count toward average handle time; never null."""
    return df.withColumn(
        "aht_eligible",
        _flag(
            F.col("status").isin(*rules.connected_statuses)
            & (F.col("talk_s_raw") > 0)
            & ~F.col("stuck")
            & (F.col("agent_id") != "")
            & ~F.col("bad_duration")
        ),
    )


def tag_calls(df: DataFrame, lookups: Lookups, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All rules and checks on raw rows (QT-02 precedes QT-07 and QT-10)."""
    df = with_local_time(df, rules)
    df = with_durations(df, rules)
    df = with_shift_date(df, lookups.night_cutoff_s)
    df = with_agent(df, lookups, rules)
    df = with_outcome(df, lookups, rules)
    df = with_campaign(df, lookups, rules)
    df = with_checks(with_transfer(df), rules)
    return with_aht_eligibility(with_rules(df), rules)


def project_clean(tagged: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """The 22 output columns of the clean call log, in order, or other ``columns`` with the same values."""
    special = {d: F.col(f"{d}_clamped") for d in DURATIONS}
    special["is_stuck"] = F.col("stuck")
    return tagged.select(*[special.get(c, F.col(c)).alias(c) for c in columns])


# -- deduplication (QT-01) ----------------------------------------------------------

RAW_COMPARE_COLUMNS = CALL_LOG_COLUMNS[1:]


def duplicate_groups(call_log: DataFrame) -> DataFrame:
    """(batch_id, call_id) pairs seen more than once in a file, with the first line.

    A grouped count with map-side partial aggregation, so a call ID repeated
    very many times costs no more than one row per map task before the shuffle.
    Empty IDs are never duplicates.
    """
    return (
        call_log.filter(nz("call_id") != "")
        .groupBy("batch_id", "call_id")
        .agg(F.min("src_row").alias("kept_src_row"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("batch_id", "call_id", "kept_src_row")
    )


class Deduplication:
    """Rows of a call log marked with their duplicate group.

    ``marked`` holds every row with ``kept_src_row`` (null unless its ID
    repeats in its file). Repeated IDs are a small share of a log, so their
    table is broadcast when its checked size allows; otherwise both sides are
    shuffled on the key and adaptive execution splits a skewed key.
    """

    def __init__(self, call_log: DataFrame):
        # Written once: the size check and every join below would otherwise group the whole log again.
        self.groups = materialize(duplicate_groups(call_log))
        self.small = self.groups.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
        side = F.broadcast(self.groups) if self.small else self.groups
        self.marked = call_log.join(side, ["batch_id", "call_id"], "left")

    def kept(self) -> DataFrame:
        m = self.marked
        return m.filter(F.col("kept_src_row").isNull() | (F.col("src_row") == F.col("kept_src_row"))).drop("kept_src_row")

    def removed(self) -> DataFrame:
        """Removed rows, verbatim, with the line that was kept instead."""
        return self.marked.filter(F.col("src_row") > F.col("kept_src_row"))

    def rejected(self) -> DataFrame:
        """Removed rows, verbatim, with ``kept_src_row`` and whether they conflict
        with the kept row in any of the other 13 raw columns."""
        m = self.marked
        kept_values = m.filter(F.col("src_row") == F.col("kept_src_row")).select(
            "batch_id", "call_id", F.struct(*[nz(c).alias(c) for c in RAW_COMPARE_COLUMNS]).alias("_kept")
        )
        own = F.struct(*[nz(c).alias(c) for c in RAW_COMPARE_COLUMNS])
        # Same row count as the checked duplicate groups: one kept row per group.
        side = F.broadcast(kept_values) if self.small else kept_values
        return self.removed().join(side, ["batch_id", "call_id"], "left").withColumn("conflict", own != F.col("_kept")).drop("_kept")
