"""Rule parameters of the call-log cleaning, attendance and KPI jobs.

The defaults are the operating rules of the contact centre (rule set v1); a
caller changes behaviour by passing another :class:`Rules`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    version: str = "v1"
    # Hours added to UTC-stamped start times to get local wall time (UTC+7).
    utc_offset_hours: int = 7
    # Talk time above this many seconds marks a stuck line (QT-06).
    stuck_limit_s: int = 7200
    # Statuses that mean the call was connected to an agent.
    connected_statuses: tuple[str, ...] = ("ANSWERED", "CONNECTED")
    abandoned_status: str = "ABANDONED"
    outbound_direction: str = "OUT"
    inbound_direction: str = "IN"
    answered_status: str = "ANSWERED"
    contact_status: str = "CONNECTED"
    # Level-1 outcome by exact connection status; any other status gives "".
    outcome_l1: tuple[tuple[str, str], ...] = (
        ("CONNECTED", "Liên hệ được"),
        ("NO_ANSWER", "Không liên hệ được"),
        ("BUSY", "Không liên hệ được"),
        ("FAILED", "Không liên hệ được"),
        ("ANSWERED", "Được nghe"),
        ("ABANDONED", "Bỏ máy"),
    )
    undetermined_outcome: str = "Chưa xác định"
    success_outcome: str = "Thành công"
    do_not_call_outcome: str = "Không làm phiền"
    transfer_note: str = "Chuyển tiếp"
    matched_link: str = "matched"
    call_id_pattern: str = r"\ACG[0-9]{6}\z"
    customer_id_pattern: str = r"\AKH[0-9]{5}\z"
    # Attendance
    double_scan_gap_s: int = 300
    match_tolerance_h: int = 4
    late_ignore_min: int = 5
    late_deduct_max_min: int = 30
    missing_scan_allowance: int = 3
    overtime_block_min: int = 30
    late_bonus_limit: int = 3
    full_day_hours: int = 8
    devices: tuple[str, ...] = ("GATE-1", "GATE-2")
    # KPI
    min_ranked_shifts: int = 8
    wasted_allowance_min: int = 15
    hourly_rate: float = 60000.0
    period_start: dt.date = field(default=dt.date(2026, 3, 2))
    period_end: dt.date = field(default=dt.date(2026, 3, 29))


DEFAULT_RULES = Rules()
