"""Spans against Python's own matches.  All personal data here is made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pipelens.llm.jobs import find_personal_data
from pipelens.llm.personal_data import KINDS, describe_spans, find_spans, personal_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return [
        True,
        kind == 1 and all(int(part) <= 255 for part in value.split(".")),
        14 <= len(digits) <= 19 and luhn(digits),
        10 <= len(digits) <= 15,
    ][kind]


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if passes(k, m[0])]
    return sorted(found)


def made_up_texts():
    rng = random.Random(3)
    cards = ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "378282246310005", "4111111111111112"]
    parts = [*cards, "a.b", "@", "x@y.zz", "example", ".com", "1", "22", "255.", "256", "0.", ".", "..", "-", " ", "+", "+1", "(", ")", "é𝄞", "\n", "555-0100", "%", "://"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]


def test_patterns():
    for text in [*made_up_texts(), None, "", "1." * 3000, "a@" * 3000 + "b.c", "9" * 4000 + ".1.1.1", "1 " * 40_000]:
        assert [s for s in find_spans(text) if s[1] < 4] == plain_spans(text), text


def test_values_behind_cues():
    text = (
        "IBAN: DE89 3704 0044 0532 0130 00 and iban DE88370400440532013000, ssn 078-05-1120, SSN 000-12-3456, "
        "078-05-1120; account no. 12345678, accountable 12345678 or ftp://me:pass@host.example/x"
    )
    found = [(KINDS[kind], text[start:end]) for start, kind, end in find_spans(text)]
    assert found == [
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ssn", "078-05-1120"),
        ("account", "12345678"),
        ("login", "ftp://me:pass@host.example"),
        ("email", "pass@host.example"),
    ]


def test_spans_in_tables(spark):
    texts = [*made_up_texts()[:500], None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "start int, text string, kind string")
    rows = docs.select("start", describe_spans(personal_spans(F.col("text"))).alias("spans")).collect()
    want = {i: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in find_spans(t)) for i, t in enumerate(texts)}
    assert {r.start: r.spans for r in rows} == want
    assert docs.limit(0).select(personal_spans(F.col("text"))).count() == 0


def test_counts_and_digests_by_document(spark, tmp_path):
    texts = [*made_up_texts()[:500], "a@b.cc c@d.ee 1.2.3.4 +1 415 555 0123 f@g.hh", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in find_personal_data(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row[1:5] == tuple(sum(kind == k for _, k, _ in spans) for kind in range(4)), texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_long_texts_take_time_in_proportion():
    # Each would take minutes if a parser read on from every anchor.
    for part in ("a", "1", "1.", "1-", "@", "a@", "+1(", "://a:", "account ", "IBAN DE89 "):
        assert len(find_spans(part * (400_000 // len(part)))) < 200_000
