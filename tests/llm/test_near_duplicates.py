"""Fingerprints and their groups against brute force."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pipelens.llm.components import connected_components
from pipelens.llm.near_duplicates import close_fingerprints, codeword_index, golay_keys, near_duplicate_groups, simhash


def plain_simhash(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(numbers, max_bits):
    root = list(range(len(numbers)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(numbers)):
        for b in range(a):
            if ((numbers[a] ^ numbers[b]) % 2**64).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(k) for k in range(len(numbers))]


def test_every_word_decodes_within_three_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 20_000)
    index = codeword_index(words)
    exact = index << 11
    remainder = exact.copy()
    for bit in range(22, 10, -1):
        remainder = np.where(remainder >> bit & 1, remainder ^ (0b110001110101 << (bit - 11)), remainder)
    distance = np.bitwise_count((exact | remainder) ^ words)
    assert distance.max() == 3


def test_close_fingerprints_share_a_key():
    rng = random.Random(2)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 2)))
        first, second = golay_keys(np.array([a, b], dtype=np.uint64).view(np.int64))
        assert set(first) & set(second)


@pytest.mark.parametrize("compared", [1, 3, 1000])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_what_brute_force_connects(spark, max_bits, compared):
    rng = random.Random(3)
    numbers = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    for _ in range(500):  # chains of small changes
        numbers.append(rng.choice(numbers) ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 3))))
    numbers = sorted(set(numbers))
    fps = spark.createDataFrame([(n,) for n in numbers], "fp long")
    roots = {r.node: r.root for r in connected_components(close_fingerprints(fps, max_bits, compared)).collect()}
    assert [roots.get(n, n) for n in numbers] == [numbers[k] for k in plain_groups(numbers, max_bits)]


def test_groups_of_texts(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "délta", "EPSILON", "zeta", "eta"]
    base = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 5, 40, 200, 70_000)]
    texts = [*base, None, "", " \t\n", "\x0b\x0c x\x1cy ÀB", *(t.upper() for t in base), base[5] + " tail", base[4]]
    docs = spark.createDataFrame([(k + 5, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, fp string")
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    numbers = [plain_simhash(t) for t in texts]
    assert [simhash(t, 3) % 2**64 for t in texts] == numbers
    assert [found[k + 5].fingerprint for k in range(len(texts))] == [f"{n:016x}" for n in numbers]
    assert [found[k + 5].component_id - 5 for k in range(len(texts))] == plain_groups(numbers, 2)


def test_odd_tables(spark):
    docs = spark.sql("select * from values (null, 'a b c'), (3L, 'a b c'), (3L, 'a b c'), (null, 'q') t(doc_id, text)")
    rows = near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [
        ("3", "3"),
        ("3", "3"),
        ("None", "3"),
        ("None", "None"),
    ]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_chain_has_one_root(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert connected_components(links).groupBy("root").count().collect() == [(0, 300)]
