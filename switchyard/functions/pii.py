"""Personal-data detectors, keyed hashing and masking as column expressions.

Patterns are Java regular expressions. ``(?U)`` makes ``\\d`` match any Unicode
decimal digit, as the detectors require.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchyard.functions.text import identity_key, is_blank, remove_ws, strip_ws

# Detector patterns (Vietnamese personal data): e-mail address; citizen ID
# (CCCD, 12 digits starting with 0); payment card (13-19 digits, optional space
# or hyphen separators, replaced only when Luhn-valid); phone number (0, 84 or
# +84, then a mobile or landline prefix, then 7-8 digits); old 9-digit ID
# (CMND, off by default); IPv4 address.
DETECTORS = {
    "EMAIL": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "CCCD": r"(?U)(?<!\d)0\d{11}(?!\d)",
    "CARD": r"(?U)(?<!\d)(?:\d[ -]?){12,18}\d(?!\d)",
    "PHONE": r"(?U)(?<![\d+])(?:\+?84[ .-]?|0)(?:[35789]|2\d)(?:[ .-]?\d){7,8}(?!\d)",
    "CMND": r"(?U)(?<!\d)\d{9}(?!\d)",
    "IP": r"(?U)(?<!\d)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d)",
}
DEFAULT_SCAN = ("EMAIL", "CCCD", "CARD", "PHONE", "IP")


def check_detectors(detectors) -> None:
    """Fail, naming them, on detectors that do not exist."""
    unknown = [d for d in detectors if d not in DETECTORS]
    if unknown:
        raise ValueError(f"unknown detectors: {', '.join(unknown)}")


def _luhn_ok(match: Column) -> Column:
    return F.coalesce(F.call_function("luhn_check", F.regexp_replace(match, r"(?U)\D", "")), F.lit(False))


def scrub(text: Column, detector: str) -> tuple[Column, Column]:
    """Replace every match of ``detector`` by ``[DETECTOR]``; returns the new
    text and the number of replacements. Card candidates are replaced only when
    their digits pass the Luhn check, so they are split out, tested one by one
    and reassembled."""
    pattern = DETECTORS[detector]
    marker = f"[{detector}]"
    if detector != "CARD":
        return F.regexp_replace(text, pattern, marker), F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    parts = F.split(text, pattern, -1)
    kept = F.transform(matches, lambda m: F.when(_luhn_ok(m), F.lit(marker)).otherwise(m))
    tail = F.zip_with(kept, F.slice(parts, 2, 1 << 30), lambda r, p: F.concat(r, p))
    rebuilt = F.concat(F.element_at(parts, 1), F.array_join(tail, ""))
    found = text.rlike(pattern)
    out = F.when(found, rebuilt).otherwise(text)
    hits = F.when(found, F.size(F.filter(matches, _luhn_ok))).otherwise(F.lit(0))
    return out, hits.cast("bigint")


def scan_text(text: Column, detectors=DEFAULT_SCAN) -> tuple[Column, dict[str, Column]]:
    """Run the detectors in order, each on the previous output. Returns the
    final text and, per detector, the replacements made at that stage (as
    expressions over the stage inputs)."""
    hits = {}
    out = text
    for d in detectors:
        out, hits[d] = scrub(out, d)
    return out, hits


def hmac_sha256_hex(message: Column, secret: str) -> Column:
    """HMAC-SHA256 (RFC 2104) of a UTF-8 text column, as lower-case hex,
    expressed with two nested SHA-256 calls over the padded key."""
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def token(col: Column, secret: str, prefix: str, normalize: bool = True, digits: int = 10) -> Column:
    """``prefix_`` plus the first hex digits of HMAC(secret, prefix|key); blank
    cells pass unchanged. Equal keys give equal tokens in every table."""
    key = identity_key(col, normalize)
    mac = hmac_sha256_hex(F.concat(F.lit(prefix + "|"), key), secret)
    return F.when(is_blank(col), col).otherwise(F.concat(F.lit(prefix + "_"), F.substring(mac, 1, digits)))


def mask(col: Column, keep_last: int = 3) -> Column:
    """White space removed, every character but the last ``keep_last`` starred;
    short values unchanged; blank cells pass unchanged."""
    s = remove_ws(col)
    n = F.length(s)
    if keep_last == 0:
        masked = F.repeat(F.lit("*"), n)
    else:
        masked = F.when(n <= keep_last, s).otherwise(F.concat(F.repeat(F.lit("*"), n - keep_last), F.right(s, F.lit(keep_last))))
    return F.when(is_blank(col), col).otherwise(masked)


def redact(col: Column, text: str = "[REDACTED]") -> Column:
    return F.when(is_blank(col), col).otherwise(F.lit(text))


def _parse_date_text(col: Column) -> Column:
    s = strip_ws(col)
    return F.coalesce(
        F.when(s.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(s, "yyyy-M-d")),
        F.when(s.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(s, "M/d/yyyy")),
        # Day-first text; when the month-first reading is also valid it wins.
        F.when(s.rlike(r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"),
               F.coalesce(F.try_to_date(s, "M-d-yyyy"), F.try_to_date(s, "d-M-yyyy"))),
    )


def generalize_date_text(col: Column, fmt: str) -> Column:
    """A date text reduced to ``fmt`` (``yyyy`` or ``yyyy-MM``); text that is no
    supported date, and blank cells, pass through unchanged."""
    d = _parse_date_text(col)
    return F.when(is_blank(col) | d.isNull(), col).otherwise(F.date_format(d, fmt))
