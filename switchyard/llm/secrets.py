"""Credentials in texts: known forms, and strings that their surroundings do not explain.

Besides the fixed patterns, a long string near a word such as "bearer" or
"private key", or assigned to a name that contains one, is compressed by
zstandard, primed with a dictionary of the text around it and of common identifiers. Names, paths and prose found nearby shrink
to a few bytes; a random credential costs nearly its full length and is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.arrays import slices

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A sensitive word with the rest of its name and what leads to a value.
SENSITIVE = re.compile(
    r"""(?:bearer|credential|auth|signature|pass(?:phrase|word|wd|code)|pwd|secret|token|jwt
        |(?:private|access|api|encryption|signing|master|shared|account|storage|session|deploy|ssh)[ _-]?key)
        [\w.-]*+["'\])]*+[\x20\t]*+(?:[:=]+>?|is\b)?[\x20\t]*+["']?""", re.ASCII | re.IGNORECASE | re.VERBOSE)
# A whole quoted string without spaces, or a run of the characters that credentials are written in.
VALUE = re.compile(r"""(?<![\w"'])["']([!#-&(-~]{16,}+)["']|([A-Za-z0-9+/_~-]++(?:\.[A-Za-z0-9+/_~-]++)*+={0,2})""", re.ASCII)
NAME = re.compile(r"""["']?[\x20\t]{0,40}[:=]""")
JOINTS = str.maketrans("", "", "_-.")
NEAR = 24
# Identifiers and values that often stand where a credential could.
IDENTIFIERS = b""" access_token refresh_token client_id client_secret authorization authentication credentials
 configuration environment variable username password default example placeholder changeme localhost development
 production certificate application/json x-www-form-urlencoded abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
 0123456789 xxxxxxxxxxxxxxxx 0000000000000000 your_api_key_here get_secret_value private_key_path public_key
"""
CONTEXT = 400
LEAST_NOVELTY = 0.7
MASK = "[secret]"


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that text[start:end] adds to its compressed surroundings, for each of its own bytes."""
    around = IDENTIFIERS + text[max(0, start - CONTEXT) : start].encode() + b"\n" + text[end : end + CONTEXT].encode()
    primed = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False, write_dict_id=False,
                                      dict_data=zstandard.ZstdCompressionDict(around, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    value = text[start:end].encode()
    return (len(primed.compress(value)) - len(primed.compress(b""))) / len(value)


def candidates(text: str):
    """Spans of the long values near a sensitive word, or assigned to a name that contains one."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if not words:
        return
    begins = [a for a, _ in words]
    for m in VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        if end - start < 16:
            continue
        before = bisect_left(begins, end + NEAR) - 1
        if before >= 0 and words[before][1] >= start - NEAR:
            # Plain words with dots between them, or before a colon or equals sign, are a name and no value.
            plain = m.lastindex == 2 and m[2].translate(JOINTS).isalpha()
            if not (plain and ("." in m[2] or NAME.match(text, end))):
                yield start, end


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then kind. An empty or null text has none."""
    text = text or ""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = sorted(spans)
    begins, reach = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max, initial=-1))
    for start, end in candidates(text):
        covered = reach[bisect_right(begins, start)] >= end
        if not covered and novelty(text, start, end) >= LEAST_NOVELTY:
            spans.append((start, end, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """``text`` with every span replaced by a mask; overlapping spans are masked together."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_scan(documents: DataFrame) -> DataFrame:
    """``documents`` with spans (array of start, end, kind) and masked_text, the text with every span masked.

    A null text stays null and has no spans. Columns of those names in the input
    give way, all others pass through. Each text is scanned whole in one task.
    """
    rest = documents.drop("spans", "masked_text")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def task(batches):
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [find_secrets(t) for t in texts]
            rows = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans] for spans in found]
            added = [pa.array(rows, pa.list_(span)), pa.array(map(masked, texts, found), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "spans", "masked_text"])

    spans = F.array().cast("array<struct<start: long, end: long, kind: string>>")
    return rest.mapInArrow(task, rest.select("*", spans.alias("spans"), F.col("text").alias("masked_text")).schema)
