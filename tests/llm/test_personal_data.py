"""Personal data found from anchors against plain regular expressions. All data here are made up for the test."""

import hashlib
import random
import re

from emporia.llm.personal_data import find_personal_data, luhn
from emporia.llm.queries import personal_data_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
digits = lambda text: re.sub("[^0-9]", "", text)


def expected(text):
    text = text or ""
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(x.lstrip("0")[:9] or 0) <= 255 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda x: (x[1], ["email", "ip", "card", "phone"].index(x[0])))


def test_matches_plain_expressions(spark):
    rng = random.Random(2)
    bits = ["a", "Z", "é", "😀", " ", " ", "-", ".", "@", "+", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "me.x@ex-a.org", "+49 (30) 123-4567", "\n", "(", ")", "_", "%", "0"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts += ["", None, "a@b@c.de", "a@b.cd@e.fg", "1.2.3.4.5.6.7.8", "300.1.1.1.1", "1" * 30_000, "a" * 50_000 + "@b.c", "9.9.9." + "0" * 5000 + "9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "id")
    for r in find_personal_data(docs).collect():
        assert [tuple(s) for s in r.spans if s.kind in ("email", "ip", "card", "phone")] == expected(r.text), r.text


def test_addresses_and_accounts(spark):
    text = "See https://ex.org/~me?q=1. IBAN: GB82 WEST 1234 5698 7654 32 or iban GB00 WEST 1234 5698 7654 32; SSN 123-45-6789, Account no. 12345678! discount 1234567"
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, spans string")
    found = [(s.kind, text[s.start : s.end]) for s in find_personal_data(docs).first().spans if s.kind in ("url", "account")]
    assert found == [("url", "https://ex.org/~me?q=1"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "123-45-6789"), ("account", "12345678")]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_counts_and_digests(spark, scratch):
    rows = [(1, "me@ex.org or me@ex.com, 10.0.0.1, https://ex.org"), (2, None), (3, "4111 1111 1111 1111 +49 30 1234567")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal_data_spans(spark, scratch).collect()}
    assert {k: (r.n_email, r.n_ip, r.n_card, r.n_phone) for k, r in found.items()} == {1: (2, 1, 0, 0), 2: (0, 0, 0, 0), 3: (0, 0, 1, 1)}
    assert found[1].spans == "email:0:9,email:13:22,ip:24:32,url:34:48" and found[2].spans == ""
    base = {1: "email:0:9,email:13:22,ip:24:32", 2: "", 3: "card:0:19,phone:20:34"}
    assert {k: r.base_sha256 for k, r in found.items()} == {k: hashlib.sha256(x.encode()).hexdigest() for k, x in base.items()}
