"""Parsing of numeric text exported as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchyard.functions.text import nz, strip_ws

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. ``NaN``, ``inf`` and hex floats are refused,
# which a plain cast to double would accept.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def whole_number(col: Column | str) -> Column:
    """The whole value of a trimmed decimal text as a long (``60.0`` is 60,
    ``1e2`` is 100); null for blank, non-numeric and fractional text."""
    raw = nz(col if isinstance(col, Column) else F.col(col))
    s = strip_ws(raw)
    v = s.try_cast("double")
    general = F.when(s.rlike(DECIMAL_TEXT) & (v % 1 == 0), v.try_cast("bigint"))
    # Fast path for the common case: text that is exactly the canonical form of
    # a long (no sign, spaces or leading zeros) needs no pattern matching.
    fast = raw.try_cast("bigint")
    return F.when(fast.cast("string") == raw, fast).otherwise(general)
