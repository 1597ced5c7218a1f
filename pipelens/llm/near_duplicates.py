"""Near duplicates by SimHash fingerprints, found with Golay codes.

A 64-bit fingerprint has three segments.  If two fingerprints differ in two bits
at most, one segment is equal in both, and the next one differs in two bits at
most.  The binary Golay code maps every 23-bit word to the one codeword within
three bits of it.  The codewords near a segment, meaning those of the segment
itself and of its one-bit changes, therefore always include one that the other
segment has too.  The equal segment and that codeword's index form the join key.

Fingerprints that share a key are compared and linked if they are close.  Where very
many share one, they are first split into smaller groups that no close pair escapes.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pipelens.llm.components import connected_components
from pipelens.llm.texts import durable

HASH_SEED = 42
# Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 16
# Fingerprints with one key that are compared with each other.
COMPARED = 64

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the 23-bit Golay code.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


# Of a word's upper twelve bits; the lower eleven are their own remainder.
UPPER_REMAINDER = np.array([_remainder(upper << 11) for upper in range(1 << 12)], dtype=np.int64)
# Remainder to the only change of at most three bits that causes it.
CORRECTION = np.zeros(1 << 11, dtype=np.int64)
for _size in range(4):
    for _bits in combinations(range(23), _size):
        _change = sum(1 << bit for bit in _bits)
        CORRECTION[_remainder(_change)] = _change


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The index (0 to 4095) of the codeword nearest to each 23-bit word."""
    remainder = UPPER_REMAINDER[words >> 11] ^ (words & 0x7FF)
    return (words ^ CORRECTION[remainder]) >> 11


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Each fingerprint's join keys; any two within two bits of each other share one."""
    fingerprints = fingerprints.astype(np.int64)
    parts = [(fingerprints >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
    keys = []
    for k in range(3):
        near, width = parts[(k + 1) % 3], SEGMENTS[(k + 1) % 3][1]
        changes = np.array([0, *(1 << bit for bit in range(width))], dtype=np.int64)
        index = codeword_index(near[:, None] ^ changes)
        keys.append(((k << 22) + parts[k][:, None] << 12) + index)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    A text with fewer words than a shingle has one shingle of all of them; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(islice(words, k, None) for k in range(size)), strict=False)
    hashes = (xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles)
    ones, n = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for start in range(0, n, BLOCK):
        block = np.fromiter(islice(hashes, BLOCK), np.dtype("<u8"), min(BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """A text's fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return of(text)


def links_among(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other, one fewer than a connected part has members."""
    bits = np.asarray(members, np.int64).view(np.uint64)
    close = np.bitwise_count(bits[:, None] ^ bits) <= max_bits
    links, left = [], set(range(len(members)))
    while left:
        reached = [left.pop()]
        for k in reached:
            for other in left.intersection(np.flatnonzero(close[k]).tolist()):
                left.remove(other)
                reached.append(other)
                links.append((int(members[other]), int(members[k])))
    return links


def split_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` for fingerprints whose keys have too many members to compare.

    Two of them differ in at most two bits exactly when some 64-bit word is within one
    bit of both, so they are grouped by the 65 words around each.  Such a group has at
    most 65 members, all close to each other, and one link each to the smallest
    connects it.
    """
    around = F.expr("concat(array(fp), transform(sequence(0, 63), bit -> fp ^ shiftleft(1L, bit)))")
    words = crowd.select("fp", F.explode(around).alias("word"))
    if max_bits == 1:
        one_away = crowd.select(F.col("fp").alias("word"))
        return words.filter("fp != word").join(one_away, "word").select(F.col("fp").alias("a"), F.col("word").alias("b"))
    groups = words.groupBy("word").agg(F.collect_set("fp").alias("fps")).filter(F.size("fps") > 1)
    return groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).filter("a != b")


def close_fingerprints(fps: DataFrame, max_bits: int, compared: int = COMPARED) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (1 or 2) of each other.

    ``fps`` has distinct ``fp``.  Those that share a Golay key are compared with each
    other, unless more than ``compared`` do; these are split first.  No list of all
    pairs is ever made, however many near copies there are.
    """

    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(golay_keys(values.to_numpy()))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(groups: pd.Series) -> pd.Series:
        return pd.Series([links_among(members, max_bits) for members in groups], dtype=object)

    keys = fps.select("fp", F.explode(keys_of("fp")).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    met = durable(keys.join(shared, "key"))
    few = met.filter(F.col("members") <= compared).groupBy("key").agg(F.array_sort(F.collect_list("fp")).alias("fps"))
    # Close fingerprints share many keys, so the same group comes up again and again.
    found = few.select("fps").distinct().select(F.explode(link("fps")).alias("l")).select("l.*")
    crowd = met.filter(F.col("members") > compared).select("fp").distinct()
    return found.unionByName(split_links(crowd, max_bits)).distinct()


def hex_digits(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest doc_id that it reaches over links of
    ``max_bits`` differing bits or fewer, itself included, and ``group``, the
    smallest fingerprint so reached.  The keys cover one or two bits.

    Null and empty texts have fingerprint 0 and are linked like any others.  Rows
    that repeat a doc_id are all returned.  A null doc_id never becomes a
    ``component_id`` unless the whole group has no other.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    marked = durable(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = durable(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_fingerprints(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fp", "root").join(lowest, "root")
    return marked.join(groups, "fp").select(
        "doc_id", hex_digits(F.col("fp")).alias("fingerprint"), "component_id", hex_digits(F.col("root")).alias("group")
    )
