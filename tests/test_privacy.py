"""Privacy functions against plain-Python definitions."""

import hashlib
import hmac
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from switchyard.functions import pii
from switchyard.functions.names import name_replacer
from switchyard.operators import privacy
from switchyard.operators.ordering import running_total


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("secret", ["k", "s" * 64, "x" * 100, "khóa bí mật"])
def test_token_is_rfc2104_hmac(spark, secret):
    got = one(spark, lambda c: pii.token(c, secret, "NV"), ["nv 000123", "NV000123", "  ", None])
    key = unicodedata.normalize("NFC", "NV000123")
    want = "NV_" + hmac.new(secret.encode(), f"NV|{key}".encode(), hashlib.sha256).hexdigest()[:10]
    assert got[:2] == [want, want] and got[2] == "  " and got[3] is None


def test_scrub_detectors(spark):
    # Made-up personal data for the test only.
    text = ("mail a.b@example.com, cccd 012345678901, card 4111 1111 1111 1111, bad 4111 1111 1111 1112, "
            "phone 0912 345 678 or +84 912345678, ip 10.0.0.1, old 123456789")
    df = spark.createDataFrame([(text,), (None,)], "t string")
    out = privacy.scrub_texts(df, "t", None, "o").collect()
    o = out[0].o
    assert "[EMAIL]" in o and "[CCCD]" in o and "[CARD]" in o and "4111 1111 1111 1112" in o
    assert o.count("[PHONE]") == 2 and "[IP]" in o and "123456789" in o
    assert out[0].hits == 6 and out[1].o is None and out[1].hits == 0


def test_mask(spark):
    got = one(spark, lambda c: pii.mask(c, 3), ["0912 345 678", "+84 912345678", "12", "", "   ", None])
    assert got == ["*******678", "*********678", "12", "", "   ", None]
    assert one(spark, lambda c: pii.mask(c, 0), ["abc"]) == ["***"]


def test_generalize_dates(spark):
    got = one(spark, lambda c: pii.generalize_date_text(c, "yyyy"),
              ["1986-07-09", "05/30/1984", "15-12-1981", "05-06-1990", "31-02-1990", "n/a", "", None])
    assert got == ["1986", "1984", "1981", "1990", "31-02-1990", "n/a", "", None]


def test_alias_numbering_and_update(spark):
    people = spark.createDataFrame(
        [(f"NV{i:06d}", f"Name {i}") for i in range(1, 1105)] + [("NV999999", " name  1 ")],
        "employee_id string, full_name string",
    )
    m = privacy.alias_map(people)
    got = {r.key: r.alias for r in m.collect()}
    assert len(got) == 1104 and got["NAME1"] == "Agent_001" and got["NAME1000"] == "Agent_1000"
    saved = privacy.alias_map(people.filter(F.col("employee_id") < "NV000500"))
    merged = privacy.update_alias_map(saved, people)
    rows_ = {r.key: r for r in merged.collect()}
    assert rows_["NAME1"].alias == "Agent_001" and not rows_["NAME1"].is_new
    assert rows_["NAME500"].alias == "Agent_500" and rows_["NAME500"].is_new
    again = privacy.update_alias_map(merged, people)
    assert again.filter("is_new").count() == 0


def replaced_plainly(text, names):
    count = 0
    for name, alias in sorted(names, key=lambda n: (-len(n[0]), n[0])):
        count += text.count(name)
        text = text.replace(name, alias)
    return text, count


def test_names_longest_first(spark):
    # Made-up names for the test only.
    names = spark.createDataFrame([("Lan Anh", "Agent_001"), ("Nguyễn Lan Anh", "Agent_002")], "name string, alias string")
    notes = spark.createDataFrame([("gọi Nguyễn Lan Anh và Lan Anh",), ("",), (None,)], "note string")
    r = {x.note: x for x in privacy.with_names_replaced(notes, "note", name_replacer(names), "o", "n").collect()}
    assert r["gọi Nguyễn Lan Anh và Lan Anh"].o == "gọi Agent_002 và Agent_001"
    assert r["gọi Nguyễn Lan Anh và Lan Anh"].n == 2
    assert r[""].n == 0 and r[None].o is None and r[None].n == 0


def test_many_names_equal_replacing_one_after_another(spark):
    # Made-up names; short alphabets let names overlap, and aliases complete further names.
    rng = random.Random(7)
    listed = {"".join(rng.choices("abAg ", k=rng.randint(4, 9))): None for _ in range(5000)}
    names = [(name, f"Ag{i % 50}ab") for i, name in enumerate(listed)]
    texts = ["".join(rng.choices("abAg ", k=rng.randint(0, 80))) for _ in range(400)]
    frame = spark.createDataFrame([(t,) for t in texts], "note string")
    found = privacy.with_names_replaced(frame, "note", name_replacer(spark.createDataFrame(names, "name string, alias string")), "o", "n")
    assert {r.note: (r.o, r.n) for r in found.collect()} == {t: replaced_plainly(t, names) for t in texts}


def test_no_names_leave_texts_alone(spark):
    names = spark.createDataFrame([], "name string, alias string")
    notes = spark.createDataFrame([("as it was",)], "note string")
    assert privacy.with_names_replaced(notes, "note", name_replacer(names), "o", "n").first().o == "as it was"


def test_running_total_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = running_total(df.repartition(16), [], [F.col("k").desc()], None, "pos")
    pos = sorted((r.k, r.pos) for r in out.collect())
    assert [p for _, p in pos] == list(range(5000, 0, -1))


def test_competition_rank(spark):
    from switchyard.operators.ordering import competition_rank

    df = spark.createDataFrame([("m", "p", "a", 3.0), ("m", "p", "b", 3.0), ("m", "p", "c", 1.0), ("m", "q", "d", 1.0)],
                               "metric string, project string, employee_id string, value double")
    got = {r.employee_id: r.position for r in competition_rank(df, ["metric", "project"], "value").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 1}
