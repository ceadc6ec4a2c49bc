"""Builders for small hand-made call-log rows used by the rule tests.

All IDs, extensions and notes here are made up for the tests.
"""

from __future__ import annotations

from switchyard.sources.tables import CALL_LOG_COLUMNS

SCHEMA = "batch_id string, src_row bigint, " + ", ".join(f"{c} string" for c in CALL_LOG_COLUMNS)

DEFAULT = {
    "call_id": "CG100001", "started_at": "2026-03-03 10:00:00", "direction": "OUT", "agent_raw": "EXT000101",
    "queue": "OB-XE", "project": "BH-XE", "customer_id": "KH12345", "wait_s": "10", "talk_s": "60",
    "hold_s": "0", "acw_s": "20", "status": "CONNECTED", "note": "đã chốt", "parent_call_id": "",
}


def rows(spark, *overrides, batch="s00_2026-03-03"):
    data = []
    for i, o in enumerate(overrides):
        r = dict(DEFAULT)
        r["call_id"] = f"CG{100001 + i:06d}"
        r.update(o)
        data.append((o.get("batch_id", batch), o.get("src_row", i + 2), *[r[c] for c in CALL_LOG_COLUMNS]))
    return spark.createDataFrame(data, SCHEMA)
