"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes one named query from the tables registered as views
under their own names. They are written independently of the Spark code and
serve as its tests. Expressions shared by several of them are built by the
helpers below.
"""

from __future__ import annotations

# Python's white space (str.isspace) as an RE2 class and as a trim set.
_WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WS_TRIM = "||".join(f"chr({ord(c)})" for c in _WS_CHARS)


def _strip(x: str) -> str:
    return f"trim({x}, {WS_TRIM})"


def _whole(x: str) -> str:
    t = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,18}}') THEN CAST({x} AS BIGINT) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND fmod(try_cast({t} AS DOUBLE), 1) = 0 THEN try_cast(try_cast({t} AS DOUBLE) AS BIGINT) END)"
    )


def _note_key(x: str) -> str:
    k = _strip(f"nfc_normalize(coalesce({x}, ''))")
    return f"(CASE WHEN {k} = nfc_normalize('(trống)') THEN '' ELSE {k} END)"


RAW = """raw AS (
  SELECT batch_id, src_row, coalesce(call_id,'') AS call_id, coalesce(started_at,'') AS started_at,
         coalesce(direction,'') AS direction, coalesce(agent_raw,'') AS agent_raw, coalesce(queue,'') AS queue,
         coalesce(project,'') AS project, coalesce(customer_id,'') AS customer_id, coalesce(wait_s,'') AS wait_s,
         coalesce(talk_s,'') AS talk_s, coalesce(hold_s,'') AS hold_s, coalesce(acw_s,'') AS acw_s,
         coalesce(status,'') AS status, coalesce(note,'') AS note, coalesce(parent_call_id,'') AS parent_call_id
  FROM call_log)"""

DUPS = """dup AS (
  SELECT batch_id, call_id, min(src_row) AS kept_src_row FROM raw WHERE call_id <> ''
  GROUP BY batch_id, call_id HAVING count(*) > 1)"""

_S = _strip("started_at")
TAGGED = f"""lt AS (
  SELECT r.*,
    CASE WHEN regexp_full_match({_S}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime({_S}, '%Y-%m-%d %H:%M:%S') END AS _loc,
    CASE WHEN regexp_full_match({_S}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
         THEN try_strptime({_S}, '%Y-%m-%dT%H:%M:%SZ') END AS _utc,
    {_whole('wait_s')} AS wait_raw, {_whole('talk_s')} AS talk_raw,
    {_whole('hold_s')} AS hold_raw, {_whole('acw_s')} AS acw_raw,
    upper(regexp_replace(agent_raw, '{WS_CLASS}', '', 'g')) AS agent_id,
    {_note_key('note')} AS note_key
  FROM base r),
cutoff AS (
  SELECT max(CAST(split_part("end", ':', 1) AS INT) * 3600 + CAST(split_part("end", ':', 2) AS INT) * 60) AS c
  FROM work_shifts WHERE overnight = 'yes'),
cal AS (
  SELECT project AS prj,
    CASE WHEN regexp_matches(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})') THEN
      CAST(regexp_extract(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})', 1) AS INT) * 3600
      + CAST(regexp_extract(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})', 2) AS INT) * 60 END AS open_s,
    CASE WHEN regexp_matches(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})') THEN
      CAST(regexp_extract(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})', 3) AS INT) * 3600
      + CAST(regexp_extract(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})', 4) AS INT) * 60 END AS close_s,
    CASE WHEN NOT regexp_matches(hours_text, '([0-9]{{1,2}}):([0-9]{{2}})\\s*[–-]\\s*([0-9]{{1,2}}):([0-9]{{2}})') THEN NULL
         WHEN regexp_matches(hours_text, 'T([2-7])\\s*[–-]\\s*(T[2-7]|CN)') THEN
           range(CAST(regexp_extract(hours_text, 'T([2-7])\\s*[–-]\\s*(T[2-7]|CN)', 1) AS INT) - 2,
                 CASE WHEN regexp_extract(hours_text, 'T([2-7])\\s*[–-]\\s*(T[2-7]|CN)', 2) = 'CN' THEN 6
                      ELSE CAST(substr(regexp_extract(hours_text, 'T([2-7])\\s*[–-]\\s*(T[2-7]|CN)', 2), 2, 1) AS INT) - 2 END + 1)
         ELSE range(0, 7) END AS days
  FROM campaigns),
dirs AS (
  SELECT direction AS d_dir, arg_min(queue, project) AS d_queue, min(project) AS d_project, arg_min(statuses, project) AS d_statuses
  FROM campaigns GROUP BY direction),
oc AS (SELECT {_note_key('note')} AS oc_note, coalesce(status, '') AS oc_status, outcome_l2 AS oc_l2 FROM outcome_codes),
lt2 AS (
  SELECT lt.*, coalesce(_loc, _utc + INTERVAL 7 HOUR) AS local_ts, _utc IS NOT NULL AS is_utc,
    CAST(coalesce(_loc, _utc + INTERVAL 7 HOUR) AS DATE) AS call_date,
    CAST(hour(coalesce(_loc, _utc + INTERVAL 7 HOUR)) AS INTEGER) AS call_hour,
    hour(coalesce(_loc, _utc + INTERVAL 7 HOUR)) * 3600 + minute(coalesce(_loc, _utc + INTERVAL 7 HOUR)) * 60
      + second(coalesce(_loc, _utc + INTERVAL 7 HOUR)) AS tod,
    wait_raw IS NULL OR talk_raw IS NULL OR hold_raw IS NULL OR acw_raw IS NULL AS bad_duration,
    coalesce(status IN ('ANSWERED','CONNECTED') AND talk_raw = 0, false) AS zero_talk,
    coalesce(wait_raw < 0, false) OR coalesce(talk_raw < 0, false) OR coalesce(hold_raw < 0, false) OR coalesce(acw_raw < 0, false) AS negative,
    coalesce(talk_raw > 7200, false) AS stuck,
    coalesce(wait_raw = 0, false) AS zero_wait,
    coalesce(status NOT IN ('ANSWERED','CONNECTED') AND (talk_raw > 0 OR hold_raw > 0), false) AS talk_not_connected,
    {_strip('parent_call_id')} <> '' AS is_transfer
  FROM lt),
lt3 AS (
  SELECT lt2.*, coalesce(tod < (SELECT c FROM cutoff), false) AS early,
    coalesce(tod + CAST(wait_raw AS DOUBLE) + CAST(talk_raw AS DOUBLE) + CAST(hold_raw AS DOUBLE) >= 86400
             OR tod + CAST(wait_raw AS DOUBLE) + CAST(talk_raw AS DOUBLE) + CAST(hold_raw AS DOUBLE) < 0, false) AS crosses
  FROM lt2),
j AS (
  SELECT lt3.*, e.employee_id AS map_emp, e.link_status AS map_link, e.agent_id AS map_agent,
         oc.oc_l2, oc.oc_note, cal.prj, cal.open_s, cal.close_s, cal.days, dirs.*
  FROM lt3
  LEFT JOIN extension_map e ON lt3.agent_id = e.agent_id
  LEFT JOIN oc ON lt3.note_key = oc.oc_note AND lt3.status = oc.oc_status
  LEFT JOIN cal ON lt3.project = cal.prj
  LEFT JOIN dirs ON lt3.direction = dirs.d_dir),
f AS (
  SELECT j.*, coalesce(map_emp, '') AS employee_id, oc_note IS NULL AS unmapped,
    agent_id <> '' AND map_agent IS NULL AS unknown_agent
  FROM j),
g AS (
  SELECT f.*,
    coalesce(direction = 'OUT' AND local_ts IS NOT NULL AND open_s IS NOT NULL AND NOT (
      (CASE WHEN open_s <= close_s THEN tod >= open_s AND tod < close_s ELSE tod >= open_s OR tod < close_s END)
      AND list_contains(days, isodow(local_ts) - 1)), false) AS qt10,
    list_filter([
      CASE WHEN agent_raw <> '' AND agent_raw <> agent_id THEN 'QT-08:DINH_DANG' END,
      CASE WHEN employee_id <> '' AND coalesce(map_link = 'matched', false) = false THEN 'QT-08:NOI_DE_XUAT' END,
      CASE WHEN agent_id <> '' AND employee_id = '' THEN 'QT-08:NGOAI_DS' END,
      CASE WHEN agent_id = '' AND status = 'ABANDONED' THEN 'QT-09:HOP_LE' END,
      CASE WHEN agent_id = '' AND status <> 'ABANDONED' THEN 'QT-09:GAN_CO' END], lambda x: x IS NOT NULL) AS agent_tokens,
    list_filter([
      CASE WHEN NOT regexp_full_match(call_id, 'CG[0-9]{{6}}') THEN 'ma_cuoc_goi_sai_mau' END,
      CASE WHEN local_ts IS NULL THEN 'thoi_diem_sai_dinh_dang' END,
      CASE WHEN d_dir IS NULL THEN 'huong_la' END,
      CASE WHEN d_dir IS NOT NULL AND (queue <> d_queue OR project <> d_project) THEN 'huong_hang_doi_du_an_khong_khop' END,
      CASE WHEN prj IS NULL THEN 'du_an_la' END,
      CASE WHEN d_dir IS NOT NULL AND NOT coalesce(list_contains(d_statuses, status), false) THEN 'trang_thai_khong_thuoc_huong' END,
      CASE WHEN NOT regexp_full_match(customer_id, 'KH[0-9]{{5}}') THEN 'ma_khach_hang_sai_mau' END,
      CASE WHEN bad_duration THEN 'thoi_luong_khong_phai_so_nguyen' END,
      CASE WHEN zero_wait THEN 'thoi_gian_cho_bang_0' END,
      CASE WHEN talk_not_connected THEN 'dam_giu_khi_khong_ket_noi' END,
      CASE WHEN unknown_agent THEN 'ma_agent_la' END,
      CASE WHEN unmapped THEN 'ghi_chu_chua_co_mapping' END], lambda x: x IS NOT NULL) AS checks
  FROM f),
tagged AS (
  SELECT g.*,
    CASE WHEN early THEN call_date - INTERVAL 1 DAY ELSE call_date END AS _sd,
    list_concat(
      list_filter([CASE WHEN is_utc THEN 'QT-02' END, CASE WHEN is_transfer THEN 'QT-03' END,
                   CASE WHEN zero_talk THEN 'QT-04' END, CASE WHEN negative THEN 'QT-05' END,
                   CASE WHEN stuck THEN 'QT-06' END, CASE WHEN early OR crosses THEN 'QT-07' END], lambda x: x IS NOT NULL),
      agent_tokens,
      list_filter([CASE WHEN qt10 THEN 'QT-10' END], lambda x: x IS NOT NULL),
      list_transform(checks, lambda c: 'CHUA-CO-QT:' || c)) AS rules,
    coalesce(status IN ('ANSWERED','CONNECTED') AND talk_raw > 0 AND NOT stuck AND agent_id <> '' AND NOT bad_duration, false) AS aht_eligible
  FROM g)"""

CLEAN_SELECT = """SELECT batch_id, src_row, call_id, local_ts, call_date, call_hour, direction, project, agent_id, employee_id,
  status,
  CASE status WHEN 'CONNECTED' THEN 'Liên hệ được' WHEN 'NO_ANSWER' THEN 'Không liên hệ được'
    WHEN 'BUSY' THEN 'Không liên hệ được' WHEN 'FAILED' THEN 'Không liên hệ được'
    WHEN 'ANSWERED' THEN 'Được nghe' WHEN 'ABANDONED' THEN 'Bỏ máy' ELSE '' END AS outcome_l1,
  coalesce(oc_l2, 'Chưa xác định') AS outcome_l2,
  CASE WHEN talk_raw < 0 THEN 0 ELSE talk_raw END AS talk_s, CASE WHEN hold_raw < 0 THEN 0 ELSE hold_raw END AS hold_s,
  CASE WHEN acw_raw < 0 THEN 0 ELSE acw_raw END AS acw_s, CASE WHEN wait_raw < 0 THEN 0 ELSE wait_raw END AS wait_s,
  is_transfer, stuck AS is_stuck, aht_eligible, rules, CAST(_sd AS DATE) AS shift_date
FROM tagged"""


def _with_clean(tail: str) -> str:
    """SQL over ``clean`` (deduplicated, tagged rows) and ``all_tagged`` (every row)."""
    return (
        f"WITH {RAW}, {DUPS},\n"
        "base AS (SELECT r.* FROM raw r LEFT JOIN dup d USING (batch_id, call_id) "
        "WHERE d.kept_src_row IS NULL OR r.src_row = d.kept_src_row),\n"
        f"{TAGGED},\nclean AS ({CLEAN_SELECT})\n{tail}"
    )


def _with_all_tagged(tail: str) -> str:
    return f"WITH {RAW},\nbase AS (SELECT * FROM raw),\n{TAGGED}\n{tail}"


CALL_LOCAL_TIME = _with_all_tagged(
    "SELECT batch_id, src_row, local_ts, is_utc, call_date, call_hour FROM lt3"
)

CALL_DURATIONS = _with_all_tagged(
    "SELECT batch_id, src_row, CASE WHEN wait_raw < 0 THEN 0 ELSE wait_raw END AS wait_s, "
    "CASE WHEN talk_raw < 0 THEN 0 ELSE talk_raw END AS talk_s, CASE WHEN hold_raw < 0 THEN 0 ELSE hold_raw END AS hold_s, "
    "CASE WHEN acw_raw < 0 THEN 0 ELSE acw_raw END AS acw_s, bad_duration, zero_talk, negative, stuck, zero_wait, "
    "talk_not_connected FROM lt3"
)

SHIFT_DATE_ASSIGNMENT = _with_all_tagged(
    "SELECT batch_id, src_row, CAST(CASE WHEN early THEN call_date - INTERVAL 1 DAY ELSE call_date END AS DATE) "
    "AS shift_date, early, crosses AS crosses_midnight, early OR crosses AS qt07 FROM lt3"
)

AGENT_RESOLUTION = _with_all_tagged(
    "SELECT batch_id, src_row, agent_id, employee_id, agent_tokens, unknown_agent FROM g"
)

CALL_OUTCOMES = _with_all_tagged(
    "SELECT batch_id, src_row, note_key, CASE status WHEN 'CONNECTED' THEN 'Liên hệ được' "
    "WHEN 'NO_ANSWER' THEN 'Không liên hệ được' WHEN 'BUSY' THEN 'Không liên hệ được' "
    "WHEN 'FAILED' THEN 'Không liên hệ được' WHEN 'ANSWERED' THEN 'Được nghe' WHEN 'ABANDONED' THEN 'Bỏ máy' "
    "ELSE '' END AS outcome_l1, coalesce(oc_l2, 'Chưa xác định') AS outcome_l2, unmapped FROM f"
)

OUT_OF_HOURS_CALLS = _with_all_tagged(
    "SELECT batch_id, src_row, project, local_ts, NOT list_contains(days, isodow(local_ts) - 1) AS closed_day "
    "FROM g WHERE qt10"
)

DATA_QUALITY_CHECKS = _with_all_tagged("SELECT batch_id, src_row, call_id, checks FROM g WHERE len(checks) > 0")

CALL_RULE_TRAIL = _with_all_tagged("SELECT batch_id, src_row, call_id, rules FROM tagged")

CLEAN_CALL_LOG = _with_clean("SELECT * FROM clean")

ROWS_BY_RULE = _with_clean("SELECT batch_id, src_row, call_id, rules FROM clean WHERE list_contains(rules, 'QT-08:NGOAI_DS')")

REJECTED_DUPLICATES = f"""WITH {RAW}, {DUPS},
k AS (SELECT r.* FROM raw r JOIN dup d USING (batch_id, call_id) WHERE r.src_row = d.kept_src_row)
SELECT r.batch_id, r.src_row, r.call_id, d.kept_src_row,
  (r.started_at, r.direction, r.agent_raw, r.queue, r.project, r.customer_id, r.wait_s, r.talk_s, r.hold_s, r.acw_s,
   r.status, r.note, r.parent_call_id) IS DISTINCT FROM
  (k.started_at, k.direction, k.agent_raw, k.queue, k.project, k.customer_id, k.wait_s, k.talk_s, k.hold_s, k.acw_s,
   k.status, k.note, k.parent_call_id) AS conflict
FROM raw r JOIN dup d USING (batch_id, call_id) JOIN k USING (batch_id, call_id)
WHERE r.src_row > d.kept_src_row"""

CONTROL_TOTALS = _with_clean("""SELECT r.batch_id, r.raw_rows, coalesce(x.rejected_rows, 0) AS rejected_rows,
  coalesce(c.clean_rows, 0) AS clean_rows, coalesce(c.legs, 0) AS legs, coalesce(c.originals, 0) AS originals,
  coalesce(c.dq_rows, 0) AS dq_rows,
  r.raw_rows = coalesce(c.clean_rows, 0) + coalesce(x.rejected_rows, 0) AS passed
FROM (SELECT batch_id, count(*) AS raw_rows FROM raw GROUP BY batch_id) r
LEFT JOIN (SELECT batch_id, count(*) AS clean_rows, count(*) FILTER (WHERE is_transfer) AS legs,
             count(*) FILTER (WHERE NOT is_transfer) AS originals,
             count(*) FILTER (WHERE len(list_filter(rules, lambda t: starts_with(t, 'CHUA-CO-QT'))) > 0) AS dq_rows
           FROM clean GROUP BY batch_id) c USING (batch_id)
LEFT JOIN (SELECT r.batch_id, count(*) AS rejected_rows FROM raw r JOIN dup d USING (batch_id, call_id)
           WHERE r.src_row > d.kept_src_row GROUP BY r.batch_id) x USING (batch_id)""")

ORIGINALS_BY_PROJECT = _with_clean(
    "SELECT batch_id, project, count(*) AS originals FROM clean WHERE NOT is_transfer GROUP BY batch_id, project"
)

HOURLY_CALL_VOLUME = _with_clean(
    "SELECT call_date, call_hour, project, count(*) AS originals, count(*) FILTER (WHERE status = 'ANSWERED') "
    "AS inbound_answered FROM clean WHERE NOT is_transfer AND local_ts IS NOT NULL GROUP BY ALL"
)

AGENT_CALL_VOLUME = _with_clean(
    "SELECT shift_date, agent_id, max(employee_id) AS employee_id, count(*) AS originals, "
    "count(*) FILTER (WHERE status IN ('ANSWERED','CONNECTED')) AS connected, "
    "CAST(coalesce(sum(CASE WHEN aht_eligible THEN coalesce(talk_s,0) + coalesce(hold_s,0) + coalesce(acw_s,0) END), 0) AS BIGINT) AS handle_s "
    "FROM clean WHERE NOT is_transfer AND shift_date IS NOT NULL AND agent_id <> '' GROUP BY shift_date, agent_id"
)

CONTACT_FUNNEL = _with_clean("""SELECT project, count(*) AS originals,
  count(*) FILTER (WHERE status = 'CONNECTED' AND NOT list_contains(rules, 'QT-04')) AS contacts,
  count(*) FILTER (WHERE status = 'CONNECTED' AND NOT list_contains(rules, 'QT-04') AND outcome_l2 = 'Thành công') AS successes,
  count(*) FILTER (WHERE direction = 'IN') AS queued, count(*) FILTER (WHERE status = 'ANSWERED') AS answered,
  CAST(successes AS DOUBLE) / nullif(contacts, 0) AS close_rate, CAST(answered AS DOUBLE) / nullif(queued, 0) AS answer_rate
FROM clean WHERE NOT is_transfer GROUP BY project""")

DAILY_PROJECT_SLICE = _with_clean("""SELECT call_date, project,
  count(*) FILTER (WHERE NOT is_transfer) AS originals,
  count(*) FILTER (WHERE NOT is_transfer AND direction = 'IN') AS queued,
  count(*) FILTER (WHERE NOT is_transfer AND status = 'ANSWERED') AS answered,
  CAST(answered AS DOUBLE) / nullif(queued, 0) AS answer_rate,
  count(*) FILTER (WHERE aht_eligible) AS aht_rows,
  CAST(sum(CASE WHEN aht_eligible THEN coalesce(talk_s,0) + coalesce(hold_s,0) + coalesce(acw_s,0) END) AS DOUBLE) / nullif(aht_rows, 0) AS aht_s
FROM clean WHERE call_date IS NOT NULL GROUP BY call_date, project""")

KPI_TOTAL_CALLS = _with_clean(
    "SELECT project, call_date, count(*) AS total_calls FROM clean WHERE NOT is_transfer AND call_date IS NOT NULL "
    "GROUP BY project, call_date"
)

KPI_ANSWER_RATE = _with_clean("""SELECT project, call_date, count(*) FILTER (WHERE status = 'ANSWERED') AS numerator,
  count(*) AS denominator, CAST(numerator AS DOUBLE) / denominator AS value,
  CASE WHEN value >= 0.90 THEN 'G' WHEN value >= 0.85 THEN 'A' ELSE 'R' END AS band
FROM clean WHERE NOT is_transfer AND direction = 'IN' AND call_date IS NOT NULL GROUP BY project, call_date""")

CALLS_OUTSIDE_PERIOD = _with_clean("""SELECT batch_id, src_row, call_id, local_ts, call_date, shift_date FROM clean
WHERE call_date IS NOT NULL AND (call_date < DATE '2026-03-02' OR call_date > DATE '2026-03-29')
  AND NOT (call_date = DATE '2026-03-30' AND shift_date = DATE '2026-03-29')""")

RECONCILE_SWITCH_TOTALS = _with_clean("""SELECT coalesce(o.site, s.site) AS site, coalesce(o.call_date, s.call_date) AS call_date,
  coalesce(o.project, s.project) AS project, o.clean_rows, o.legs, s.switch_calls, o.clean_rows - s.switch_calls AS diff
FROM (SELECT split_part(batch_id, '_', 1) AS site, call_date, project, count(*) AS clean_rows,
             count(*) FILTER (WHERE is_transfer) AS legs FROM clean WHERE call_date IS NOT NULL GROUP BY ALL) o
FULL OUTER JOIN (SELECT site, call_date, project, sum(total_calls) AS switch_calls FROM switch_totals GROUP BY ALL) s
  ON o.site = s.site AND o.call_date = s.call_date AND o.project = s.project""")

KPI_AHT = _with_clean("""SELECT level, project, employee_id, numerator, denominator, CAST(numerator AS DOUBLE) / denominator AS value,
  CASE WHEN project = 'BH-XE' THEN (CASE WHEN value >= 170 AND value <= 220 THEN 'G' WHEN value < 150 OR value > 260 THEN 'R' ELSE 'A' END)
       WHEN project = 'CS-NET' THEN (CASE WHEN value <= 360 THEN 'G' WHEN value <= 420 THEN 'A' ELSE 'R' END) END AS band
FROM (
  SELECT 'project' AS level, project, CAST(NULL AS VARCHAR) AS employee_id,
         CAST(sum(coalesce(talk_s,0) + coalesce(hold_s,0) + coalesce(acw_s,0)) AS BIGINT) AS numerator, count(*) AS denominator
  FROM clean WHERE aht_eligible GROUP BY project
  UNION ALL
  SELECT 'agent', project, employee_id, CAST(sum(coalesce(talk_s,0) + coalesce(hold_s,0) + coalesce(acw_s,0)) AS BIGINT), count(*)
  FROM clean WHERE aht_eligible AND employee_id <> '' GROUP BY project, employee_id)""")

OUTCOME_DISTRIBUTION = _with_all_tagged(
    "SELECT status, coalesce(oc_l2, 'Chưa xác định') AS outcome_l2, unmapped, count(*) AS n_rows, "
    "count(*) / (SELECT count(*) FROM call_log) AS share FROM f GROUP BY ALL"
)

NOTE_FREQUENCY = f"""SELECT note, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, note ASC) AS INTEGER) AS position
FROM (SELECT CASE WHEN k = '' THEN nfc_normalize('(trống)') ELSE k END AS note, count(*) AS n_rows
      FROM (SELECT {_note_key('note')} AS k FROM call_log) GROUP BY 1)"""

LOOKUP_KEY_CHECK = f"""SELECT source_table, key_value, count(*) AS n FROM (
  SELECT 'extension_map' AS source_table, upper(regexp_replace(coalesce(agent_id, ''), '{WS_CLASS}', '', 'g')) AS key_value FROM extension_map
  UNION ALL
  SELECT 'outcome_codes', {_note_key('note')} || '|' || coalesce(status, '') FROM outcome_codes)
GROUP BY ALL HAVING count(*) >= 2"""

SHIFT_WINDOWS = """SELECT r.employee_id, r.shift_date, r.shift_code,
  CAST(r.shift_date AS TIMESTAMP) + to_minutes(CAST(split_part(w.start, ':', 1) AS INT) * 60 + CAST(split_part(w.start, ':', 2) AS INT)) AS start_ts,
  CAST(r.shift_date AS TIMESTAMP) + to_minutes(CAST(split_part(w."end", ':', 1) AS INT) * 60 + CAST(split_part(w."end", ':', 2) AS INT)
    + CASE WHEN w.overnight = 'yes' THEN 1440 ELSE 0 END) AS end_ts,
  w.break_min,
  CAST(CAST(split_part(w."end", ':', 1) AS INT) * 60 + CAST(split_part(w."end", ':', 2) AS INT)
    + CASE WHEN w.overnight = 'yes' THEN 1440 ELSE 0 END
    - (CAST(split_part(w.start, ':', 1) AS INT) * 60 + CAST(split_part(w.start, ':', 2) AS INT)) - w.break_min AS INTEGER) AS paid_min
FROM (SELECT DISTINCT employee_id, shift_date, shift_code FROM shift_roster) r JOIN work_shifts w ON r.shift_code = w.shift_code"""

STATE_INTERVALS = f"""WITH ev AS (
  SELECT DISTINCT upper(regexp_replace(agent_id, '{WS_CLASS}', '', 'g')) AS agent_id, ts, state,
    CASE WHEN lower({_strip('reason')}) <> '' THEN lower({_strip('reason')}) END AS reason
  FROM agent_events WHERE ts IS NOT NULL)
SELECT agent_id, ts AS start_ts,
  lead(ts) OVER (PARTITION BY agent_id ORDER BY ts, CASE state WHEN 'LOGIN' THEN 0 WHEN 'READY' THEN 1
    WHEN 'NOT_READY' THEN 2 WHEN 'LOGOUT' THEN 3 ELSE 4 END, state, reason NULLS FIRST) AS end_ts,
  state, reason, date_diff('second', start_ts, end_ts) AS seconds
FROM ev"""

STATE_TIME_TOTALS = f"""WITH iv AS ({STATE_INTERVALS})
SELECT agent_id, state, reason, count(*) AS events, CAST(coalesce(sum(seconds), 0) AS BIGINT) AS seconds,
  count(*) FILTER (WHERE end_ts IS NULL) AS open_events FROM iv GROUP BY ALL"""

INVALID_SCANS = """SELECT b.employee_id, b.scanned_at, b.device, list_filter([
    CASE WHEN s.employee_id IS NULL THEN 'unknown_employee' END,
    CASE WHEN b.device IS NULL OR b.device NOT IN ('GATE-1', 'GATE-2') THEN 'unknown_device' END,
    CASE WHEN b.scanned_at IS NULL THEN 'null_time' END,
    CASE WHEN b.scanned_at IS NOT NULL AND count(*) OVER (PARTITION BY b.employee_id, b.scanned_at) > 1 THEN 'repeated' END,
    CASE WHEN CAST(b.scanned_at AS DATE) < s.hire_date THEN 'before_hire' END], lambda x: x IS NOT NULL) AS problems
FROM badge_scans b LEFT JOIN staff s ON b.employee_id = s.employee_id
QUALIFY len(problems) > 0"""

COLLAPSE_DOUBLE_SCANS = """WITH s AS (SELECT employee_id, scanned_at AS ts FROM badge_scans WHERE scanned_at IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY employee_id ORDER BY ts) IS NULL
      OR date_diff('second', lag(ts) OVER (PARTITION BY employee_id ORDER BY ts), ts) >= 300 THEN 1 ELSE 0 END AS st FROM s),
c AS (SELECT *, sum(st) OVER (PARTITION BY employee_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cid FROM f)
SELECT employee_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS scans FROM c GROUP BY employee_id, cid"""

MASK_PHONES = f"""SELECT employee_id, CASE WHEN phone IS NULL OR {_strip('phone')} = '' THEN phone
  WHEN length(regexp_replace(phone, '{WS_CLASS}', '', 'g')) <= 3 THEN regexp_replace(phone, '{WS_CLASS}', '', 'g')
  ELSE repeat('*', length(regexp_replace(phone, '{WS_CLASS}', '', 'g')) - 3) || right(regexp_replace(phone, '{WS_CLASS}', '', 'g'), 3) END
  AS phone_masked FROM staff"""

IDENTITY_COVERAGE = f"""WITH sp AS (
  SELECT coalesce(agent_raw, '') AS spelling, count(*) AS calls, 0 AS state_events FROM call_log GROUP BY 1
  UNION ALL SELECT coalesce(agent_id, ''), 0, count(*) FROM agent_events GROUP BY 1),
agg AS (SELECT spelling, sum(calls) AS calls, sum(state_events) AS state_events FROM sp GROUP BY spelling),
k AS (SELECT *, upper(regexp_replace(spelling, '{WS_CLASS}', '', 'g')) AS agent_id FROM agg),
sc AS (SELECT employee_id, count(*) AS n FROM badge_scans GROUP BY employee_id)
SELECT k.spelling, k.agent_id, e.employee_id, e.link_status, CAST(k.calls AS BIGINT) AS calls,
  CAST(k.state_events AS BIGINT) AS state_events,
  CASE WHEN k.spelling = k.agent_id THEN coalesce(sc.n, 0) END AS scans
FROM k LEFT JOIN extension_map e ON k.agent_id = e.agent_id LEFT JOIN sc ON e.employee_id = sc.employee_id"""

BATCH_SUMMARY = f"""WITH ct AS ({CONTROL_TOTALS})
SELECT batch_id, false AS is_total, raw_rows, rejected_rows, clean_rows, legs, originals, dq_rows, passed FROM ct
UNION ALL
SELECT NULL, true, sum(raw_rows), sum(rejected_rows), sum(clean_rows), sum(legs), sum(originals), sum(dq_rows), bool_and(passed) FROM ct"""

RULE_HIT_COUNTS = _with_clean("""SELECT b.batch_id, r.rule, CASE WHEN r.rule = 'QT-01' THEN coalesce(x.n, 0) ELSE
  (SELECT count(*) FROM clean c WHERE c.batch_id = b.batch_id
     AND len(list_filter(c.rules, lambda t: t = r.rule OR starts_with(t, r.rule || ':'))) > 0) END AS n_rows
FROM (SELECT DISTINCT batch_id FROM raw) b
CROSS JOIN (SELECT 'QT-' || lpad(CAST(i AS VARCHAR), 2, '0') AS rule FROM range(1, 11) t(i)) r
LEFT JOIN (SELECT r2.batch_id, count(*) AS n FROM raw r2 JOIN dup d USING (batch_id, call_id)
           WHERE r2.src_row > d.kept_src_row GROUP BY r2.batch_id) x ON x.batch_id = b.batch_id""")

UNRULED_EXAMPLES = _with_clean("""SELECT batch_id, substr(tok, 12) AS check_name, count(*) AS n_rows,
  list(call_id ORDER BY src_row)[1:3] AS examples
FROM (SELECT batch_id, src_row, call_id, unnest(rules) AS tok FROM clean)
WHERE starts_with(tok, 'CHUA-CO-QT:') GROUP BY batch_id, tok""")

BROKEN_TRANSFERS = _with_clean(f"""SELECT l.batch_id, l.src_row, l.call_id, l.parent AS parent_call_id,
  CASE WHEN p.n IS NULL THEN 'missing_parent' ELSE 'parent_not_transfer' END AS reason
FROM (SELECT c.batch_id, c.src_row, c.call_id, {_strip('t.parent_call_id')} AS parent
      FROM clean c JOIN tagged t USING (batch_id, src_row) WHERE c.is_transfer) l
LEFT JOIN (SELECT batch_id, call_id, count(*) AS n, bool_or(note_key = 'Chuyển tiếp') AS noted FROM tagged GROUP BY ALL) p
  ON p.batch_id = l.batch_id AND p.call_id = l.parent
WHERE p.n IS NULL OR NOT p.noted""")

KPI_CLOSE_RATE = _with_clean("""SELECT c.employee_id, s.project, count(*) FILTER (WHERE outcome_l2 = 'Thành công') AS numerator,
  count(*) AS denominator, CAST(numerator AS DOUBLE) / denominator AS value,
  CASE WHEN value >= 0.10 THEN 'G' WHEN value >= 0.07 THEN 'A' ELSE 'R' END AS band
FROM clean c LEFT JOIN staff s ON c.employee_id = s.employee_id
WHERE NOT is_transfer AND status = 'CONNECTED' AND NOT list_contains(rules, 'QT-04') AND c.employee_id <> ''
GROUP BY c.employee_id, s.project""")

_NAME_KEY = f"upper(regexp_replace({_strip('nfc_normalize(full_name)')}, '{WS_CLASS}', '', 'g'))"
PSEUDONYMIZE_NAMES = f"""WITH k AS (
  SELECT {_NAME_KEY} AS key, min(employee_id) AS first_seen FROM staff
  WHERE full_name IS NOT NULL AND {_strip('full_name')} <> '' GROUP BY 1),
n AS (SELECT key, 'Agent_' || CASE WHEN rn < 1000 THEN lpad(CAST(rn AS VARCHAR), 3, '0') ELSE CAST(rn AS VARCHAR) END AS alias
      FROM (SELECT key, row_number() OVER (ORDER BY first_seen, key) AS rn FROM k))
SELECT s.employee_id, s.full_name,
  CASE WHEN s.full_name IS NULL OR {_strip('s.full_name')} = '' THEN s.full_name ELSE n.alias END AS alias
FROM staff s LEFT JOIN n ON n.key = {_NAME_KEY.replace('full_name', 's.full_name')}"""

_BT = _strip("birth_date")
GENERALIZE_DATES = f"""SELECT employee_id, strftime(hire_date, '%Y-%m') AS hire_month,
  CASE WHEN birth_date IS NULL OR {_BT} = '' THEN birth_date
       ELSE coalesce(strftime(coalesce(
         CASE WHEN regexp_full_match({_BT}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({_BT}, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match({_BT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({_BT}, '%m/%d/%Y') END,
         CASE WHEN regexp_full_match({_BT}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN
           coalesce(try_strptime({_BT}, '%m-%d-%Y'), try_strptime({_BT}, '%d-%m-%Y')) END), '%Y'), birth_date) END AS birth_year
FROM staff"""


_CAL_START = TAGGED.index("cal AS (")
_CAL_END = TAGGED.index("dirs AS (")
OPERATING_CALENDAR = "WITH " + TAGGED[_CAL_START:_CAL_END].rstrip().rstrip(",") + "\nSELECT prj AS project, open_s, close_s, days FROM cal"

INVALID_STATE_EVENTS = f"""SELECT e.agent_id, e.ts, e.state, e.reason, list_filter([
    CASE WHEN e.agent_id <> upper(regexp_replace(e.agent_id, '{WS_CLASS}', '', 'g')) THEN 'bad_format' END,
    CASE WHEN m.agent_id IS NULL THEN 'unmapped_agent' END,
    CASE WHEN e.ts IS NULL THEN 'null_time' END,
    CASE WHEN e.ts IS NOT NULL AND count(*) OVER (PARTITION BY upper(regexp_replace(e.agent_id, '{WS_CLASS}', '', 'g')), e.ts) > 1
         THEN 'repeated_key' END,
    CASE WHEN e.state NOT IN ('LOGIN', 'READY', 'NOT_READY', 'LOGOUT') THEN 'unknown_state' END,
    CASE WHEN e.state = 'NOT_READY' AND coalesce({_strip('e.reason')}, '') = '' THEN 'missing_reason' END],
  lambda x: x IS NOT NULL) AS problems
FROM agent_events e
LEFT JOIN (SELECT DISTINCT agent_id FROM extension_map) m ON upper(regexp_replace(e.agent_id, '{WS_CLASS}', '', 'g')) = m.agent_id
QUALIFY len(problems) > 0"""

LEAVE_ADJUSTED_SHIFTS = f"""WITH w AS ({SHIFT_WINDOWS}),
r AS (SELECT employee_id, shift_date,
        bool_or(kind = 'leave_day' AND approval = 'approved') AS day_ok,
        bool_or(kind = 'leave_half_am' AND approval = 'approved') AS half_ok,
        bool_or(kind = 'leave_day' AND approval = 'pending') AS day_pending,
        bool_or(kind = 'leave_half_am' AND approval = 'pending') AS half_pending,
        max(CASE WHEN kind = 'leave_half_am' AND approval = 'approved' THEN hours END) AS half_hours
      FROM leave_requests WHERE kind IN ('leave_day', 'leave_half_am') AND approval <> 'rejected' GROUP BY ALL)
SELECT w.employee_id, w.shift_date, w.shift_code,
  CASE WHEN r.day_ok THEN 'full_approved' WHEN r.half_ok THEN 'half_approved' WHEN r.day_pending THEN 'full_pending'
       WHEN r.half_pending THEN 'half_pending' ELSE 'none' END AS leave,
  CASE WHEN NOT coalesce(r.day_ok, false) AND coalesce(r.half_ok, false)
       THEN w.start_ts + to_seconds(CAST(CAST(r.half_hours * 3600 AS BIGINT) + w.break_min * 60 AS BIGINT)) ELSE w.start_ts END AS expected_start,
  w.end_ts AS expected_end
FROM w LEFT JOIN r ON w.employee_id = r.employee_id AND w.shift_date = r.shift_date"""


DO_NOT_CALL_BREACHES = _with_clean(f"""SELECT t.batch_id, t.src_row, q.customer_id, t.agent_id, t.local_ts, q.requested_at
FROM tagged t
JOIN (SELECT {_strip('customer_id')} AS customer_id, min(local_ts) AS requested_at
      FROM tagged WHERE oc_l2 = 'Không làm phiền' AND local_ts IS NOT NULL GROUP BY ALL) q
  ON {_strip('t.customer_id')} = q.customer_id AND q.customer_id <> ''
WHERE t.direction = 'OUT' AND {_strip('t.parent_call_id')} = '' AND t.local_ts > q.requested_at""")


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    names = {
        "call_local_time": CALL_LOCAL_TIME, "call_durations": CALL_DURATIONS,
        "shift_date_assignment": SHIFT_DATE_ASSIGNMENT, "agent_resolution": AGENT_RESOLUTION,
        "call_outcomes": CALL_OUTCOMES, "out_of_hours_calls": OUT_OF_HOURS_CALLS,
        "data_quality_checks": DATA_QUALITY_CHECKS, "call_rule_trail": CALL_RULE_TRAIL,
        "clean_call_log": CLEAN_CALL_LOG, "rows_by_rule": ROWS_BY_RULE, "rejected_duplicates": REJECTED_DUPLICATES,
        "control_totals": CONTROL_TOTALS, "originals_by_project": ORIGINALS_BY_PROJECT,
        "hourly_call_volume": HOURLY_CALL_VOLUME, "agent_call_volume": AGENT_CALL_VOLUME,
        "contact_funnel": CONTACT_FUNNEL, "daily_project_slice": DAILY_PROJECT_SLICE,
        "kpi_total_calls": KPI_TOTAL_CALLS, "kpi_answer_rate": KPI_ANSWER_RATE,
        "calls_outside_period": CALLS_OUTSIDE_PERIOD, "reconcile_switch_totals": RECONCILE_SWITCH_TOTALS,
        "kpi_aht": KPI_AHT, "outcome_distribution": OUTCOME_DISTRIBUTION, "note_frequency": NOTE_FREQUENCY,
        "lookup_key_check": LOOKUP_KEY_CHECK, "shift_windows": SHIFT_WINDOWS, "state_intervals": STATE_INTERVALS,
        "state_time_totals": STATE_TIME_TOTALS, "invalid_scans": INVALID_SCANS,
        "collapse_double_scans": COLLAPSE_DOUBLE_SCANS, "mask_phones": MASK_PHONES,
        "identity_coverage": IDENTITY_COVERAGE, "batch_summary": BATCH_SUMMARY, "rule_hit_counts": RULE_HIT_COUNTS,
        "unruled_examples": UNRULED_EXAMPLES, "broken_transfers": BROKEN_TRANSFERS, "kpi_close_rate": KPI_CLOSE_RATE,
        "pseudonymize_names": PSEUDONYMIZE_NAMES, "generalize_dates": GENERALIZE_DATES,
        "operating_calendar": OPERATING_CALENDAR, "invalid_state_events": INVALID_STATE_EVENTS,
        "leave_adjusted_shifts": LEAVE_ADJUSTED_SHIFTS, "do_not_call_breaches": DO_NOT_CALL_BREACHES,
    }
    return names
