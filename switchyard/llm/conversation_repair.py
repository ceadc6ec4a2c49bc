"""Cheapest repair of conversations whose turns are damaged or out of order.

A repaired conversation has an optional system turn and then pairs of a user's
and an assistant's turn. Each row is reduced to one symbol: its role and fault.
What a run of symbols can do is one small matrix: for every two states of the
target pattern the least cost between them and the edits that reach it. Repeated
runs, within and across conversations, become rules of a grammar, so that their
matrix is computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from switchyard.session import materialize

BLANK = r"\A[\x20\x09-\x0D]*\z"
TRUNCATED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# States of the pattern: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# A row that must go is "-"; others are their role's initial ("x" for any other), upper-case when truncated.
GONE, OTHER = "-", "x"
# A pair of symbols becomes a rule when it occurs this often in a batch, and makes up this share of its symbols: replacing
# rarer pairs would take longer than the matrix products that it saves.
RULE_USES = 8
RULE_SHARE = 1 / 64
BATCH_SYMBOLS = 1 << 18
HASH_PRIME, HASH_BASE = (1 << 61) - 1, 1_000_003


class Rope:
    """A text made by joining others, which it shares instead of copying; equal texts have equal hashes."""

    __slots__ = ("hash", "left", "power", "right", "size", "text")

    def __init__(self, text: str = "", left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if left is None:
            self.size = len(text)
            self.hash = reduce(lambda h, c: (h * HASH_BASE + ord(c)) % HASH_PRIME, text, 0)
            self.power = pow(HASH_BASE, len(text), HASH_PRIME)
        else:
            self.size = left.size + right.size
            self.hash = (left.hash * right.power + right.hash) % HASH_PRIME
            self.power = left.power * right.power % HASH_PRIME

    def __add__(self, other: Rope) -> Rope:
        return Rope(left=self, right=other) if self.size and other.size else (self if self.size else other)

    def __lt__(self, other: Rope) -> bool:
        """Order of the texts; equal stretches are passed over by their hashes."""
        a, b = [self], [other]
        while a and b:
            x, y = a.pop(), b.pop()
            if x.size == y.size and x.hash == y.hash:
                continue
            if x.left is None and y.left is None:
                n = min(x.size, y.size)
                if x.text[:n] != y.text[:n]:
                    return x.text < y.text
                a += [Rope(x.text[n:])] * (x.size > n)
                b += [Rope(y.text[n:])] * (y.size > n)
            elif y.left is None or (x.left is not None and x.size >= y.size):
                a += [x.right, x.left]
                b.append(y)
            else:
                b += [y.right, y.left]
                a.append(x)
        return bool(b)

    def __str__(self) -> str:
        out, stack = [], [self]
        while stack:
            x = stack.pop()
            if x.left is None:
                out.append(x.text)
            else:
                stack += [x.right, x.left]
        return "".join(out)


# (from state, to state) to the least cost and its edits; pairs that cannot be reached are missing.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """What two runs can do one after the other: the least sums of costs, ties to the first edits in ASCII order."""
    out: Matrix = {}
    for (i, j), (cost, edits) in first.items():
        for k in range(4):
            then = second.get((j, k))
            if then:
                found = cost + then[0], edits + then[1]
                if (i, k) not in out or found < out[i, k]:
                    out[i, k] = found
    return out


def _insertions() -> Matrix:
    """Between any two states, the fewest inserted turns (only a user's or an assistant's can be inserted)."""
    out = {(i, i): (0, Rope()) for i in range(4)}
    for steps in range(1, 4):
        for (i, j), (cost, _) in list(out.items()):
            for role in "ua":
                k = NEXT.get((j, role))
                if k is not None and (i, k) not in out:
                    out[i, k] = cost + INSERT_COST, Rope(INSERT * steps)
    return out


INSERTIONS = _insertions()


def symbol_matrix(symbol: str) -> Matrix:
    """One row, after any insertions before it."""
    extra = TRUNCATED_COST if symbol.isupper() else 0
    step: Matrix = {(i, i): (DELETE_COST, Rope(DELETE)) for i in range(4)}
    if symbol != GONE:
        for (i, role), k in NEXT.items():
            if role == symbol.lower():
                step[i, k] = extra, Rope(KEEP)
            elif role != "s":
                step[i, k] = RENAME_COST + extra, Rope(RENAME)
    return product(INSERTIONS, step)


def compress(sequences: list[list[int]], symbols: int) -> list[tuple[int, int]]:
    """Replace the most frequent pair of neighbours by a new symbol until none is frequent enough; returns the pairs, in order.

    ``sequences`` are changed in place; new symbols are numbered from ``symbols``.
    """
    rules: list[tuple[int, int]] = []
    counts: Counter = Counter()
    where: dict[tuple[int, int], set[int]] = {}
    size = sum(map(len, sequences))
    for n, sequence in enumerate(sequences):
        for pair in pairwise(sequence):
            counts[pair] += 1
            where.setdefault(pair, set()).add(n)
    while counts:
        pair = max(counts, key=counts.__getitem__)
        if counts[pair] < max(RULE_USES, RULE_SHARE * size):
            break
        new = symbols + len(rules)
        rules.append(pair)
        for n in where.pop(pair):
            old, out, i = sequences[n], [], 0
            counts.subtract(pairwise(old))
            while i < len(old):
                both = i + 1 < len(old) and (old[i], old[i + 1]) == pair
                out.append(new if both else old[i])
                i += 1 + both
            sequences[n] = out
            size += len(out) - len(old)
            for p in pairwise(out):
                counts[p] += 1
                where.setdefault(p, set()).add(n)
        del counts[pair]
    return rules


def cheapest_edits(rows: list[str]) -> list[tuple[int, str]]:
    """For every conversation, given as one symbol per row, the least cost and its edits in order."""
    alphabet = sorted(set().union(*rows))
    code = {s: i for i, s in enumerate(alphabet)}
    distinct = sorted(set(rows))
    sequences = [[code[s] for s in row] for row in distinct]
    matrices = [symbol_matrix(s) for s in alphabet]
    for a, b in compress(sequences, len(alphabet)):
        matrices.append(product(matrices[a], matrices[b]))
    found = {}
    for row, sequence in zip(distinct, sequences, strict=True):
        parts = [matrices[s] for s in sequence]
        # Neighbours are joined in pairs, so that long conversations keep shallow ropes.
        while len(parts) > 1:
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = product(parts[0], INSERTIONS) if parts else INSERTIONS
        cost, edits = min(ends[START, k] for k in (START, ASSISTANT) if (START, k) in ends)
        found[row] = cost, str(edits)
    return [found[row] for row in rows]


# Rows summed up at once before whole conversations are put together.
CHUNK_ROWS = 4096
FINE, BLANK_ROW, DUPLICATE, CUT = ".", "b", "d", "t"
LEGAL = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _placed(conversations: DataFrame) -> DataFrame:
    """The rows in order (turn with nulls first, role, text), each with its ``place`` in that order, written once.

    They are spread by ranges of that order, so a conversation of any length is many tasks.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ranged = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(16))).sortWithinPartitions("conv_id", "turn", "role", "text")
    return materialize(ranged.withColumns({"place": F.monotonically_increasing_id(), "same": F.sha2(F.concat("role", F.lit("\n"), "text"), 256)}))


def _initial(role: Column) -> Column:
    return F.when(role.rlike(r"\A[sua]"), F.left(role, F.lit(1))).otherwise(OTHER)


def _symbols(placed: DataFrame) -> DataFrame:
    """Per conversation its chunks in order: role initials and first faults of up to 4,096 rows, and their turns."""
    repeated = placed.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = repeated.withColumnsRenamed({"conv_id": "conversation", "same": "said"})
    rows = placed.select("conv_id", "turn", "place", "same", _initial(F.col("role")).alias("role"), F.col("text").rlike(BLANK).alias("is_blank"),
                         F.col("text").rlike(TRUNCATED).alias("is_cut"))
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("same") == F.col("said")), "left")
    fault = F.when(F.col("is_blank"), BLANK_ROW).when(F.col("place") > F.col("first"), DUPLICATE).when(F.col("is_cut"), CUT).otherwise(FINE)
    rows = rows.select("conv_id", "turn", "place", F.concat("role", fault).alias("symbol"))
    listed = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    chunks = rows.groupBy("conv_id", F.floor(F.col("place") / CHUNK_ROWS).alias("chunk")).agg(
        F.array_join(F.transform(listed, lambda x: x["symbol"]), "").alias("symbols"),
        F.size(F.collect_set("turn")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"))
    return chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "symbols", "turns", "low", "high"))).alias("chunks"))


def _missing_turns(chunks: list[dict]) -> int:
    """Turns missing between the lowest and the highest; a turn at the border of two chunks is counted in both."""
    known = [c for c in chunks if c["low"] is not None]
    if not known:
        return 0
    shared = sum(a["high"] == b["low"] for a, b in pairwise(known))
    return known[-1]["high"] - known[0]["low"] + 1 - (sum(c["turns"] for c in known) - shared)


def _reports(conversations: list[list[dict]]) -> Iterator[tuple]:
    symbols = ["".join(c["symbols"] for c in chunks) for chunks in conversations]
    roles, faults = [s[::2] for s in symbols], [s[1::2] for s in symbols]
    rows = ["".join(GONE if f in (BLANK_ROW, DUPLICATE) else r.upper() if f == CUT else r for r, f in zip(*both, strict=True)) for both in zip(roles, faults, strict=True)]
    for chunks, role, fault, (cost, audit) in zip(conversations, roles, faults, cheapest_edits(rows), strict=True):
        illegal = sum(a + b not in LEGAL for a, b in pairwise(role))
        yield _missing_turns(chunks), fault.count(BLANK_ROW), fault.count(DUPLICATE), fault.count(CUT), illegal, cost, audit


def conversation_faults(placed: DataFrame) -> DataFrame:
    """Gaps, counts of faults and the cheapest edits of every conversation."""
    key = placed.schema["conv_id"].dataType

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, conversations, at = batch.column("conv_id"), batch.column("chunks").to_pylist(), 0
            while at < len(conversations):
                end, size = at, 0
                while end < len(conversations) and size < BATCH_SYMBOLS:
                    size += sum(len(c["symbols"]) for c in conversations[end])
                    end += 1
                columns = list(zip(*_reports(conversations[at:end]), strict=True))
                arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.string())]
                yield pa.RecordBatch.from_arrays([keys.slice(at, end - at), *arrays], ["conv_id", *(c.split()[0] for c in REPORT.split(", "))])
                at = end

    return _symbols(placed).mapInArrow(task, f"conv_id {key.simpleString()}, {REPORT}")


def repaired(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that the edits ``audit`` make of ``rows``."""
    position = -((len(audit) - audit.count(DELETE)) % 2)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            yield role if edit == KEEP else ("user", "assistant")[position % 2], text
            position += 1


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 512).columns), strict=True)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation of ``conversations`` (conv_id, turn, role, text), and its repaired turns.

    The first table has one row per conv_id: ``gaps`` (turn numbers missing
    between the lowest and the highest), rows by their first fault (``blank``,
    ``duplicate`` of an earlier role and text, ``truncated``: ends without .!?),
    ``illegal`` neighbours of roles, and the ``cost`` and edits (``audit``) of
    the cheapest repair: K keeps a row, R makes it a user's or an assistant's
    (3), D deletes it (4; blank and duplicate rows must go), I inserts an empty
    turn (3); a truncated row that stays costs 3. Among equal costs the first
    audit in ASCII order is taken. The second table has the turns that these
    edits leave: conv_id, position (from 0), role, text, in order within each task.

    Null roles and texts are read as empty, null turns come first, and rows with
    a null conv_id are one conversation. Equal turns are ordered by role and
    text. A conversation may have any number of rows: only its symbols and edits,
    a few bytes per row, are ever held together.
    """
    placed = _placed(conversations)
    report = materialize(conversation_faults(placed))
    key = placed.schema["conv_id"].dataType
    types = (to_arrow_type(key), pa.int64(), pa.string(), pa.string())

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["conv_id", "position", "role", "text"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        # Every conversation's first row carries its edits; the others follow in order.
        for key, rows in groupby(_rows_of(batches), key=lambda row: row[0]):
            audit = next(rows)[3]
            for position, (role, text) in enumerate(repaired(audit, ((r[2], r[3]) for r in rows))):
                out.append((key, position, role, text))
                if len(out) == 512:
                    yield as_batch(out)
                    out = []
        yield as_batch(out)

    edits = report.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(placed.select("conv_id", "place", "role", "text"))
    turns = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        task, f"conv_id {key.simpleString()}, position long, role string, text string")
    return report, turns


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation's ``role:text`` lines, for repaired turns as they come from the repair, in order."""
    key = turns.schema["conv_id"].dataType

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, digests = [], []
        for conversation, rows in groupby(_rows_of(batches), key=lambda row: row[0]):
            digest = sha256()
            for _, position, role, text in rows:
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            keys.append(conversation)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(keys, to_arrow_type(key)), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    return turns.mapInArrow(task, f"conv_id {key.simpleString()}, sha256 string")
