"""Counts against plain Python, and the guarantee of the cutoffs against exact arithmetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from pipelens.llm.quality_rules import RULES, binomial_tail, controlled_cutoffs, judge_quality, text_figures


def plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_figures(spark):
    rng = random.Random(5)
    alphabet = ["a", "b", "C#", "d|", "é𝄞", "\n", "\n", " ", "\t", "\x0b", "\r\n"]
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n\n", "x", "x y", "a a a a", "one two three one two three", "w " * 50_000, "\x1c \x85 a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = text_figures(docs, "doc_id").collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {k: plain_figures(t) for k, t in enumerate(texts)}


@pytest.mark.parametrize(("hits", "trials", "rate"), [(0, 1, 0.5), (0, 500, 0.03), (7, 500, 0.03), (90, 4000, 0.03)])
def test_binomial_tail_is_exact(spark, hits, trials, rate):
    p = Fraction(rate)
    exact = float(sum(comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(hits + 1)))
    found = spark.range(1).select(binomial_tail(F.lit(hits), F.lit(trials), rate)).first()[0]
    assert found == pytest.approx(exact, rel=1e-9)


def figures(spark, rows):
    columns = "stratum string, good boolean, n_symbols long"
    rest = {"word_chars": 100, "n_capitals": 0, "n_dup_lines": 0, "n_lines": 1, "n_repeat_words": 0, "n_words": 10}
    named = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], f"doc_id long, {columns}")
    return named.withColumns({k: F.lit(v) for k, v in rest.items()})


def test_cutoffs_are_safe_and_useful(spark):
    rows = [("en", True, k % 10) for k in range(2000)] + [("en", False, 30)] * 200 + [("fr", True, 1)] * 20
    rows += [("fr", False, 30)] * 20
    found = {(r.stratum, r.rule): r.cutoff for r in controlled_cutoffs(figures(spark, rows)).collect()}
    assert 0.08 < found["en", "symbols"] < 0.3
    assert ("en", "capitals") not in found  # tells nothing apart, so it rejects nothing
    assert not [key for key in found if key[0] == "fr"]  # too few to show anything


def test_a_rule_that_would_reject_good_texts_is_not_used(spark):
    rows = [("en", True, 30 if k % 20 == 0 else 0) for k in range(2000)] + [("en", False, 30)] * 2000
    found = {r.rule: r.cutoff for r in controlled_cutoffs(figures(spark, rows)).collect()}
    assert found.get("symbols", 1.0) >= 0.3


def test_rules_that_reject_different_texts_are_safe_together(spark):
    shares = ("n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
    # Each rule alone would reject 2.5 % of the good documents, all of them together 10 %.
    rows = [(k, k < 8000, *(50 if (k % 40 == rule if k < 8000 else k % 4 == rule) else 0 for rule in range(4))) for k in range(12_000)]
    holdout = spark.createDataFrame(rows, f"doc_id long, good boolean, {' long, '.join(shares)} long").withColumns(
        {"stratum": F.lit("en"), "word_chars": F.lit(100), "n_lines": F.lit(100), "n_words": F.lit(100)}
    )
    cutoffs = {r.rule: r.cutoff for r in controlled_cutoffs(holdout).collect()}
    rejected = F.lit(False)
    for rule, cutoff in cutoffs.items():
        rejected = rejected | (F.expr(RULES[rule]) > cutoff)
    assert holdout.filter(F.col("good") & rejected).count() <= 0.03 * 8000


def test_verdicts_and_odd_rows(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    good = [" ".join(word() for _ in range(60)) for _ in range(400)]
    bad = [" ".join(word() + "%%%" for _ in range(60)) for _ in range(60)]
    texts = [*good, *bad, None, "", "short text", "same words again " * 40]
    rows = [(k, t, None if k % 2 else "", 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([(k, int(k < 400)) for k in range(0, 460)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert kept == {k: k < 400 for k in range(len(texts))}
    unlabelled = judge_quality(docs, labels.limit(0))
    assert unlabelled.filter("kept").count() == 460
    assert judge_quality(docs.limit(0), labels).count() == 0
