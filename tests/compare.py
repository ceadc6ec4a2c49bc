"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "call_log", "agent_events", "badge_scans", "shift_roster", "leave_requests", "switch_totals", "staff",
    "extension_map", "work_shifts", "campaigns", "outcome_codes", "documents",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(con, sql)
    if sc != dc:
        return f"columns differ: spark {sc} duckdb {dc}"
    if sr == dr:
        return None
    only_s = list((sr - dr).elements())[:show]
    only_d = list((dr - sr).elements())[:show]
    return (f"rows differ: spark {sum(sr.values())} duckdb {sum(dr.values())}; "
            f"only spark {only_s}; only duckdb {only_d}")
