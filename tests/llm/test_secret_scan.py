"""Spans against Python's own matches.  All keys here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from pipelens.llm import secret_scan
from pipelens.llm.secret_scan import describe_spans, find_secrets, labelled_strings, redact, train_ratios

ASSIGNMENT = re.compile(
    r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{secret_scan.KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(spans))


def made_up_texts():
    rng = random.Random(7)
    parts = ["password", "TOKEN", "api_key", "ApiKey", "secret=", ": ", " = ", '"', "'", "AKIA", "é𝄞", "\n", " ", "short"]
    hexes = ["".join(rng.choices("0123456789abcdef", k=n)) for n in (8, 31, 32, 40)]
    uppers = ["".join(rng.choices("ABCDEF0123456789", k=n)) for n in (7, 11, 12, 30)]
    return ["".join(rng.choices(parts + hexes + uppers, k=rng.randint(0, 25))) for _ in range(1500)]


def test_known_formats(spark):
    texts = [*made_up_texts(), None, "", "token=" * 500 + "abcdefgh1", "x" * 200_000 + " secret: 12345678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(docs, [0.0] * secret_scan.CHARS**2).select("doc_id", describe_spans(F.col("secrets")).alias("s"))
    assert {r.doc_id: r.s for r in rows.collect()} == {k: plain_spans(t) for k, t in enumerate(texts)}


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = ["read", "write", "user", "name", "table", "count", "value", "index", "order", "total", "first", "last"]
    name = lambda: "_".join(rng.choices(parts, k=5))
    key = lambda: "".join(rng.choices(letters, k=32))
    samples = [(name(), False) for _ in range(2000)] + [(key(), True) for _ in range(2000)]
    ratios = train_ratios(spark.createDataFrame(samples, "string string, is_random boolean"))
    texts = [f"see {name()} and" for _ in range(300)] + [f"see {key()} and" for _ in range(300)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios)
    hits = {r.doc_id for r in found.filter(F.size("secrets") > 0).select("doc_id").collect()}
    assert not [k for k in hits if k < 300]
    assert len(hits) >= 295


def test_short_random_strings_are_found(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = ["read", "write", "user", "name", "table", "count", "value", "index", "order", "total", "first", "last"]
    name = lambda: "_".join(rng.choices(parts, k=3))
    key = lambda n: "".join(rng.choices(letters, k=n))  # made up
    samples = [(name(), False) for _ in range(3000)] + [(key(32), True) for _ in range(2000)]
    ratios = train_ratios(spark.createDataFrame(samples, "string string, is_random boolean"))
    texts = [f"see {name()} and" for _ in range(300)] + [f"see {key(rng.randint(16, 19))} and" for _ in range(300)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios)
    hits = {r.doc_id for r in found.filter(F.size("secrets") > 0).select("doc_id").collect()}
    assert not [k for k in hits if k < 300]
    assert len(hits) >= 225


def test_samples_come_from_known_formats(spark):
    docs = spark.createDataFrame([("id " + "0a" * 16,), ("an_ordinary_name",), (None,)], "text string")
    rows = {(r.string, r.is_random) for r in labelled_strings(docs).collect()}
    assert rows == {("0a" * 16, True), ("0A" * 16, True), ("an_ordinary_name", False)}
    assert set(train_ratios(labelled_strings(docs.limit(0)))) == {0.0}


def test_texts_are_not_searched_again_for_each_sample(spark):
    docs = spark.createDataFrame([], "text string")
    plan = labelled_strings(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan.split("Generate")[1] and "RLIKE" not in plan.split("Generate")[0], plan


def test_redaction(spark):
    texts = ["é token=abcdefgh1 b " + "0f" * 20 + "!", "token=" + "0f" * 20, "nothing", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = find_secrets(docs, [0.0] * secret_scan.CHARS**2).select(redact(F.col("text"), F.col("secrets")))
    assert [r[0] for r in found.collect()] == ["é [SECRET] b [SECRET]!", "[SECRET]", "nothing", None, ""]


def test_long_texts_are_searched_whole(spark):
    rng = random.Random(6)
    parts = ["word ", "a, b. ", "token : 'abcdefgh12' ", "password  =  12345678 ", "é\n", "=", " ", "AKIA" + "Z" * 12 + " ", "0f" * 16 + ";"]
    texts = ["".join(rng.choices(parts, k=n)) for n in (300, 3000, 30_000, 30_000)] + ["x" * 5000 + "=" * 3000, "a:" * 4000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, known string")
    ratios = [0.0] * secret_scan.CHARS**2
    found = find_secrets(docs, ratios)
    rows = found.select("doc_id", describe_spans(F.col("secrets")).alias("s"), redact(F.col("text"), F.col("secrets")).alias("r"))
    rows = {r.doc_id: (r.s, r.r) for r in rows.collect()}
    assert {k: spans for k, (spans, _) in rows.items()} == {k: plain_spans(t) for k, t in enumerate(texts)}
    cleaned = docs.select("doc_id", secret_scan.redact_secrets(F.col("text"), ratios).alias("r")).collect()
    assert {r.doc_id: r.r for r in cleaned} == {k: text for k, (_, text) in rows.items()}
    nothing = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r[0] for r in nothing.select(secret_scan.redact_secrets(F.col("text"), ratios)).collect()] == [None, ""]
