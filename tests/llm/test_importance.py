"""Weights, scores and ranks against plain Python."""

import hashlib
import math
import random
import re
import zlib

from pipelens.llm import importance


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(docs, target, percent, min_words):
    counted = {i: features(t) for i, t in docs}
    s, t = [0] * 10_000, [0] * 10_000
    for total, texts in ((s, [t for _, t in docs]), (t, target)):
        for text in texts:
            for bucket in features(text)[1]:
                total[bucket] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 1e4) / ((a + 1) * (sum(t) + 1e4)))) for a, b in zip(s, t)]
    rows = {}
    for i, (_, runs) in counted.items():
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    eligible = sorted((i for i, (n, _) in counted.items() if n >= min_words), key=lambda i: (-rows[i][2], i))
    ranks = {i: place + 1 for place, i in enumerate(eligible[: percent * len(eligible) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def made_up_texts(n):
    rng = random.Random(9)
    words = ["Alpha", "beta", "γάμμα", "É", "δ1", "x", "2024", "İ", "\u0085", "𝄞", "end."]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(n)]


def test_draw(spark, monkeypatch):
    texts = [*made_up_texts(400), None, "", "a", "Word " * 3000]
    texts += ["same words " * 12] * 40
    docs, target = list(enumerate(texts)), [*made_up_texts(20)[:9], "beta beta alpha", None]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, weight int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, min_words in ((25, 20), (100, 0), (0, 1)):
        rows = importance.resample(table, wanted, percent, min_words).collect()
        found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows}
        assert len(rows) == len(docs) and found == plain_draw(docs, target, percent, min_words)


def test_joining_texts_changes_nothing(monkeypatch):
    import pandas as pd

    texts = pd.Series([*made_up_texts(100), None, ""])
    alone = [features(t)[1] for t in texts]
    for size in (1, 300, 10**6):
        monkeypatch.setattr(importance, "JOINED_BYTES", size)
        together = [[] for _ in texts]
        for first, text, starts in importance.joined(texts):
            for bucket, owner in zip(*importance.hashed_runs(text, starts)):
                together[first + owner].append(bucket)
        assert [sorted(b) for b in together] == [sorted(b) for b in alone]


def test_empty_tables_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    some = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], schema)
    assert importance.resample(none, none).count() == 0
    rows = importance.resample(some, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
