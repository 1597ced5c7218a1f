"""Passages that the test puts into texts are found, others are not."""

import random

from pipelens.llm.decontamination import benchmark_passages


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_finds_changed_passages(spark):
    rng = random.Random(9)
    items = [made_up_words(rng, rng.randint(14, 60)) for _ in range(40)]
    texts, expected = [], {}
    for k in range(400):
        words = made_up_words(rng, rng.randint(0, 300))
        if k % 2:
            item = rng.randrange(40)
            passage = [w if rng.random() < 0.95 else "changed" for w in items[item]]
            if sum(a == b for a, b in zip(passage, items[item], strict=True)) >= 0.8 * len(passage):
                at = rng.randint(0, len(words))
                words[at:at] = passage
                expected[k] = (item, at)
        texts.append((k, "\n ".join(words).title()))
    texts += [(400, None), (401, ""), (402, " ".join(items[0][2:])), (403, " ".join(items[0][: len(items[0]) // 2]))]
    expected[402], expected[403] = (0, -2), (0, 0)
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, hash int")
    bench = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(0, " ".join(items[0])), (90, None), (None, "x"), (91, "a b")],
        "item_id long, text string",
    )
    found = {r.doc_id: (r.item_id, r.start) for r in benchmark_passages(docs, bench).collect()}
    assert found == expected
    assert benchmark_passages(docs, bench.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), bench).count() == 0


def test_finds_parts_of_items(spark):
    rng = random.Random(11)
    long, short, around = made_up_words(rng, 1000), made_up_words(rng, 16), made_up_words(rng, 50)
    texts = [
        [*around, *long[150:850], *around],
        [*around, *short[:8], "inserted", *short[8:], *around],
        [*around, *short[:7], *around, *short[9:], *around],  # only a few words at a time
        around,
    ]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.same_words) for r in benchmark_passages(docs, bench).collect()}
    assert found == {(0, 0, 700), (1, 1, 8)}


def test_blocks_of_hashes_give_the_same(spark, monkeypatch):
    rng = random.Random(10)
    items = [made_up_words(rng, 20) for _ in range(5)]
    docs = spark.createDataFrame([(k, " ".join(w + items[(k + 1) % 5])) for k, w in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    whole = sorted(benchmark_passages(docs, bench).collect())
    monkeypatch.setattr("pipelens.llm.decontamination.HASHES_AT_ONCE", 50)
    assert sorted(benchmark_passages(docs, bench).collect()) == whole
    assert len(whole) == 10


def held(item, words, start):
    """Whether an item whose first word would stand at ``start`` is held there, word by word."""
    equal = [0 <= start + k < len(words) and words[start + k] == word for k, word in enumerate(item)]
    score = stretch = most = 0
    for k, same in enumerate(equal):
        if 0 <= start + k < len(words):
            score += 0.2 if same else -0.8
            stretch = 0 if score < -1e-9 else stretch + same
            score, most = max(score, 0), max(most, stretch)
    return sum(equal) >= 0.8 * len(item) or most >= 8


def test_items_of_every_length_equal_brute_force(spark):
    rng = random.Random(12)
    items = [made_up_words(rng, n) for n in range(1, 25) for _ in range(3)]
    texts = []
    for k in range(900):
        words, copy = made_up_words(rng, rng.randint(0, 12)), [*items[k % len(items)]]
        for at in rng.sample(range(len(copy)), rng.randint(0, len(copy) // 4)):
            copy[at] = "changed"
        at = rng.randint(0, len(words))
        texts.append(words[:at] + copy + words[at:])
    want = {
        (t, i)
        for t, words in enumerate(texts)
        for i, item in enumerate(items)
        if any(held(item, words, start) for start in range(1 - len(item), len(words)))
    }
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, bench).collect()}
    assert found <= want
    for n in range(1, 25):
        of_length = {pair for pair in want if len(items[pair[1]]) == n}
        assert len(found & of_length) >= 0.9 * len(of_length) > 0, n
