"""Held-out accuracy of the trained classifiers on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from pipelens.llm import quality_ranking, toxicity

WORDS = ["river", "stone", "market", "window", "garden", "letter", "winter", "silver", "number", "travel"]
INSULTS = ["idiot", "moron", "worthless"]
MISSPELT = ["idiots", "morons", "worthles", "idiott"]


def prose(rng, extra=(), n=60):
    words = ["".join(rng.choices("aeioubdfglmnprst", k=6)) if rng.random() < 0.5 else rng.choice(WORDS) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_toxic_misspellings_are_found(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.choices(INSULTS, k=3) if k % 4 == 0 else ()) for k in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_on(docs, labels)
    unseen = [prose(rng, rng.choices(MISSPELT, k=3) if k % 2 else ()) for k in range(200)] + [None, "", "x" * 100_000]
    scored = spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string")
    found = {r[0]: r[1] for r in scored.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert sum((found[k] >= 0.5) == bool(k % 2) for k in range(200)) >= 180
    assert found[200] == found[201] and all(0 <= score <= 1 for score in found.values())


@pytest.mark.parametrize("toxic", [[], [0], [1]])
def test_one_kind_of_label(spark, toxic):
    docs = spark.createDataFrame([(k, "some text") for k in range(3)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, t, 1) for k, t in enumerate(toxic)], "doc_id long, toxic int, quality int")
    model = toxicity.train_on(docs, labels)
    assert (docs.select(toxicity.toxicity(F.col("text"), model)).first()[0] >= 0.5) == (toxic == [1])
    fitted = quality_ranking.fit_on(docs, labels)
    assert docs.select(quality_ranking.quality(F.col("text"), *fitted)).first()[0] >= 0.3


def test_poor_texts_rank_below_good_ones(spark):
    rng = random.Random(2)
    spoil = [str.upper, lambda t: t.replace(" ", "## "), lambda t: " ".join(w + " " + w for w in t.split()[:10]) * 4]
    texts = [rng.choice(spoil)(prose(rng)) if k % 5 == 0 else prose(rng, n=rng.randint(20, 300)) for k in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.filter("doc_id < 1000").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    fitted = quality_ranking.fit_on(docs, labels)
    rows = docs.filter("doc_id >= 1000").select("doc_id", quality_ranking.quality(F.col("text"), *fitted)).collect()
    assert sum((score >= 0.3) == (doc_id % 5 != 0) for doc_id, score in rows) >= 490


def test_all_labelled_texts_set_the_cut_off(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, prose(rng, n=rng.randint(20, 300))) for k in range(1000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    fitted = quality_ranking.fit_on(docs, labels, 50)
    assert docs.filter(quality_ranking.quality(F.col("text"), *fitted) < 0.3).count() == 200
