"""Byte-level encoding, spelling variants and conversation repair against plain versions. All texts and turns are made up."""

import os
import random
from collections import Counter
from itertools import product

import pytest
import tiktoken

from switchyard.llm import byte_pieces, conversation_repair, spelling_variants

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n a", "it's 12.5 漢字\x1c\x85 x", "a" * 50_000, "ab" * 20_000, " " * 3000 + "x", "<|endoftext|>", "é ́ 　 !!$ a.b"]


def test_byte_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pieces.ByteEncoder(path).ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("aabe  \n't.,!12ßé\xa0", k=rng.randint(0, 60))) for _ in range(2000)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, None)]
    found = byte_pieces.encode_and_decode_bytes(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("block", [1024, 5])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    rng = random.Random(4)
    words = list({"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(400)})
    listed = [w for w in words for _ in range(rng.choice([1, 5, 6, 30, 200]))] + ["Ébab"] * 9
    rng.shuffle(listed)
    texts = [" ".join(listed[i : i + 50]).upper().replace("É", "é") for i in range(0, len(listed), 50)] + [None, "", "1 2"]
    n = {w: k for w, k in Counter(w for t in texts for w in (t or "").lower().split() if w.isalpha()).items() if k >= 5 and len(w) >= 6}
    want, form = {}, {}
    for w in n:
        close = [v for v in n if near(v, w)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
        want[w] = len(close)
    rows = {r.word: r for r in spelling_variants.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    assert rows.keys() == n.keys() and any(form.values())
    for w, r in rows.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w], root, n[w], want[w], n.get(form[w]))


def test_no_words_give_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def all_repairs(symbols):
    """Every repair with at most one insertion at each place, as (cost, edits): far more than the cheapest needs."""
    for edits in product("KRD", repeat=len(symbols)):
        for gaps in product(("", "I", "II"), repeat=len(symbols) + 1):
            audit = gaps[0] + "".join(e + g for e, g in zip(edits, gaps[1:], strict=True))
            size, rows, cost, at = len(audit) - audit.count("D"), iter(symbols), 0, 0
            if size == 1:
                continue
            target = "s" * (size % 2) + "ua" * (size // 2)
            for edit in audit:
                symbol = next(rows) if edit != "I" else ""
                if edit == "D":
                    cost += 4
                    continue
                role, at = target[at], at + 1
                if symbol == "-" or (edit == "K" and symbol.lower() != role) or (edit in "RI" and role == "s"):
                    break
                cost += 3 * (edit in "RI") + 3 * symbol.isupper()
            else:
                yield cost, audit


def test_cheapest_edits_equal_all_repairs():
    rng = random.Random(6)
    rows = ["".join(rng.choices("ssuuaaxUA-", k=rng.randint(0, 4))) for _ in range(120)]
    assert conversation_repair.cheapest_edits(rows) == [min(all_repairs(r)) for r in rows]


def test_a_long_conversation_is_repaired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK_ROWS", 7)
    turns = [(1, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(3000) if i != 1500]
    odd = [(2, None, None, None), (2, 5, "user", "cut"), (2, 5, "user", "cut"), (None, 1, "user", "hi."), (None, 2, "assistant", "yes.")]
    report, kept = conversation_repair.repair_conversations(spark.createDataFrame(turns + odd, "conv_id long, turn int, role string, text string"))
    rows = {r.conv_id: r for r in report.collect()}
    assert (rows[1].gaps, rows[1].illegal, rows[1].cost, rows[1].audit) == (1, 1, 3, "K" * 1500 + "I" + "K" * 1499)
    assert (rows[2].gaps, rows[2].blank, rows[2].duplicate, rows[2].truncated) == (0, 1, 1, 1)
    assert (rows[None].cost, rows[None].audit) == (0, "KK")
    texts = [r.text for r in kept.where("conv_id = 1").orderBy("position").collect()]
    assert texts == [f"turn {i}." if i != 1500 else "" for i in range(3000)]


def test_no_conversations(spark):
    report, kept = conversation_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert report.count() == kept.count() == 0
