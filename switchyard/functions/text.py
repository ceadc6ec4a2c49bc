"""Text normalisation as Spark column expressions.

White space follows Python's definition (``str.isspace``): Unicode
``White_Space`` plus the four information separators U+001C to U+001F. It is
removed by character, not by pattern: these functions run several times on
every row, and Spark repeats them in each filter that it moves to the scan.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WS = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# The note value that stands for "blank" in call notes and outcome codes.
BLANK_NOTE = unicodedata.normalize("NFC", "(trống)")


def nz(col: Column | str) -> Column:
    """Null text as the empty string."""
    return F.coalesce(_c(col), F.lit(""))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_c(col), F.lit(WS))


def remove_ws(col: Column | str) -> Column:
    """Remove every white-space character."""
    return F.translate(_c(col), WS, "")


def is_blank(col: Column | str) -> Column:
    """True for null, empty and white-space-only text."""
    return _c(col).isNull() | (strip_ws(_c(col)) == "")


def _composer(finish: Callable[[str], str]):
    """Unicode NFC composition followed by ``finish``. Spark has no built-in for it, so this runs as an
    Arrow-batched UDF, on each distinct text of a batch once: typed notes repeat a few hundred texts."""

    @F.arrow_udf(StringType())
    def nfc(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        composed = [finish(unicodedata.normalize("NFC", v)) for v in coded.dictionary.to_pylist()]
        return pa.array(composed, coded.dictionary.type).take(coded.indices)

    return nfc


nfc = _composer(str)
nfc_stripped = _composer(str.strip)


def note_key(col: Column | str) -> Column:
    """The matching key of an outcome note: NFC, stripped, ``(trống)`` as blank."""
    k = nfc_stripped(nz(col))
    return F.when(k == F.lit(BLANK_NOTE), F.lit("")).otherwise(k)


def canonical_code(col: Column | str) -> Column:
    """An extension or similar code with all white space removed, upper-cased."""
    return F.upper(remove_ws(nz(col)))


def identity_key(col: Column | str, normalize: bool = True) -> Column:
    """The key under which a personal value is tokenised or aliased: NFC and
    stripped; with ``normalize`` also free of white space and upper-cased."""
    k = strip_ws(nfc(_c(col)))
    return F.upper(remove_ws(k)) if normalize else k


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
