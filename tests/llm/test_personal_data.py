"""Personal data: positions against Python's regular expressions, votes and masking."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from pricefold.llm.personal_data import document_personal_data, masked, personal_data, reliabilities, written

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up texts for these tests: invented addresses, numbers and near misses.
TEXTS = [
    None, "", "😀 é a.b@x.org_c@y.z.com. @ b@c", "1.2.3.4.5.6.7.8 and 300.1.1.1 or 01.002.255.0", "4111 1111 1111 1111 4111-1111-1111-1112",
    "+1 (555) 010-9999. +49 30 1234567) +12 (3", "call 415-555-0134 or (212) 555-0188 now", "9" * 30000, "a" * 30000, "1.1.1.1 " * 300, "6 " * 9000,
]


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            n = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 16 <= len(n) <= 19 and luhn(n), "phone": 8 <= len(n) <= 15}
            if ok[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_sure_spans_equal_plain_patterns(spark, root):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal_data(table.withColumn("found", F.lit(1))).select("doc_id", written(F.col("sure")).alias("s")).collect()}
    assert got == {i: ",".join(plain(t)) for i, t in enumerate(TEXTS)}
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").dropDuplicates(["doc_id"]).collect()
    rows = {r.doc_id: r for r in document_personal_data(spark, f"{root}/odd").collect()}
    for d in docs:
        spans, r = plain(d.text), rows[d.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in PLAIN] == [sum(s.startswith(kind) for s in spans) for kind in PLAIN]
        assert set(spans) - {""} <= set(r.spans.split(","))
    assert personal_data(table.limit(0)).count() == 0


def test_numbers_without_country_code_are_added_and_masked(spark):
    # Invented contact lines; most candidates are well formed, as in real text.
    rows = [(i, f"write to user{i}@mail.example.com or call +1 (415) 555-01{i:02d}") for i in range(60)] + [(100, TEXTS[6]), (101, "no data"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = docs.join(personal_data(docs), "doc_id").select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[0] == "write to <EMAIL> or call <PHONE>" and got[101] == "no data" and got[102] is None
    assert got[100] == "call <PHONE> or <PHONE> now"


def test_unreliable_votes_are_found_out():
    truth = reliabilities({(1, 1, 0, 1): 900.0, (1, -1, 0, 1): 50.0, (-1, -1, 0, 1): 800.0, (-1, 1, 0, 1): 40.0, (1, 1, 1, 1): 100.0, (-1, -1, -1, -1): 50.0})
    assert truth[1, 1, 1, 1] > 0.95 and truth[-1, -1, -1, -1] < 0.05


def test_more_than_the_patterns_is_found_and_clean_texts_stay(spark):
    draw = random.Random(11)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    # Invented personal data, keys and account numbers, none of them real, and harmless numbers.
    hidden = [lambda: f'the token = "{draw.getrandbits(160):040x}" was sent', lambda: f"API_KEY={draw.getrandbits(128):032X}", lambda: f"paid with {digits(15)}{draw.choice('1379')} today",
              lambda: f"from {digits(4)} {digits(4)} {digits(4)} {digits(4)}, thanks", lambda: f"password: 'x{draw.getrandbits(100):025x}'", lambda: f"ring 415-555-{digits(4)} at noon"]
    plainly = [lambda: f"write to user{digits(3)}@mail.example.com", lambda: f"+1 (415) 555-{digits(4)} is mine", lambda: f"host 10.{draw.randrange(255)}.3.4 answered"]
    clean = [lambda: f"under version {digits(1)}.{digits(1)} of the License", lambda: f"ISBN 978{digits(13)}", lambda: f"about 0.{digits(16)} on average", lambda: f"in {digits(4)} some {digits(2)},000 people came",
             lambda: f"see /articles/a-long-title-about-prices-in-{digits(4)}", lambda: f"order {digits(16)} has shipped", lambda: "nothing to see here"]
    texts = [(kind, make()) for _ in range(60) for kind, makers in (("hidden", hidden), ("plain", plainly), ("clean", clean)) for make in makers]
    rows = personal_data(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    caught = {kind: [bool(r.spans) for r in rows if texts[r.doc_id][0] == kind] for kind in ("hidden", "plain", "clean")}
    assert all(caught["plain"]) and sum(bool(r.sure) for r in rows if texts[r.doc_id][0] == "hidden") < 0.1 * len(caught["hidden"])
    assert sum(caught["hidden"]) > 0.95 * len(caught["hidden"]), [t for r in rows if not r.spans and (t := texts[r.doc_id])[0] == "hidden"][:5]
    # A harmless number that passes every check of a card number is taken for one; nothing is added to these.
    added = [texts[r.doc_id] for r in rows if texts[r.doc_id][0] == "clean" and r.spans != r.sure]
    assert not added, added[:5]
