"""Drawing texts that resemble a target: importance resampling over hashed word runs.

Every run of one or two words falls into one of a fixed number of buckets.  A bucket's
gain is the log of how much more often the target uses it than the corpus, a text's
weight the mean gain of its runs.  Texts are drawn without replacement by adding
Gumbel noise to the weights and taking the highest sums.

Texts are worked on many at a time: they are joined with a separator, one pass of a
pattern finds all words, and runs across the border of two texts are masked by the
offsets at which the texts start.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipelens.llm.texts import durable

BUCKETS = 10_000
# Letters and digits of ASCII, in lower case, and all bytes of other characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
# Texts are joined up to this many bytes; a longer text is worked on alone.
JOINED_BYTES = 4_000_000


def joined(texts: pd.Series) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Neighbouring texts in one string: the first one's place, the string and where each text starts."""
    first, parts, size = 0, [], 0
    for text in texts:
        encoded = (text or "").encode("utf-8", "surrogatepass").lower()
        if parts and size + len(encoded) > JOINED_BYTES:
            yield first, SEPARATOR.join(parts), offsets(parts)
            first, parts, size = first + len(parts), [], 0
        parts.append(encoded)
        size += len(encoded) + 1
    if parts:
        yield first, SEPARATOR.join(parts), offsets(parts)


def offsets(parts: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + len(SEPARATOR)
    return np.concatenate([[0], np.cumsum(lengths)[:-1]])


def hashed_runs(text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of one or two words, and which text it belongs to."""
    crc32 = zlib.crc32
    words, places = [], []
    for match in WORD.finditer(text):
        words.append(match[0])
        places.append(match.start())
    owner = np.searchsorted(starts, np.array(places, np.int64), side="right") - 1
    singles = np.fromiter(map(crc32, words), np.int64, len(words))
    # A checksum can go on from where another ended.
    pairs = (crc32(b" " + word, before) for word, before in zip(words[1:], singles.tolist()))
    doubles = np.fromiter(pairs, np.int64, max(0, len(words) - 1))
    inside = owner[1:] == owner[:-1]
    return np.concatenate([singles, doubles[inside]]) % BUCKETS, np.concatenate([owner, owner[1:][inside]])


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many runs of all texts fall into each bucket.

    Every task adds up its own texts, so only one count per bucket and task is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, text, starts in joined(batch["text"]):
                total += np.bincount(hashed_runs(text, starts)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    per_task = texts.select("text").mapInPandas(count, "bucket long, n long")
    counts = [0] * BUCKETS
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: list[int], corpus: list[int]) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus, rounded down.

    Every bucket counts one run more than it holds, so that none is empty.
    """
    t, s = np.array(target, float), np.array(corpus, float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` (runs of words) and ``weight`` (their mean gain, rounded down) of a text."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            features, gain = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for first, text, starts in joined(texts):
                buckets, owner = hashed_runs(text, starts)
                part = slice(first, first + len(starts))
                features[part] = np.bincount(owner, minlength=len(starts))
                # Sums of whole numbers stay exact in doubles up to 2 ** 53.
                gain[part] = np.bincount(owner, gains[buckets], len(starts))
            weight = gain // np.maximum(features, 1)
            yield pd.DataFrame({"n_words": (features + 1) // 2, "n_features": features, "weight": weight})

    return weights(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, always the same for an id and seed."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def rank_drawn(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """``scored`` with ``rank`` 1, 2, 3... for the drawn texts, NULL for the others.

    Scores are whole numbers in a narrow range, so there are few different ones whatever
    the number of texts: the texts with better scores are counted per score, and only
    texts of one score are put in order by id.
    """
    eligible = F.col("n_words") >= min_words
    per_score = scored.filter(eligible).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    better = per_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("better"))
    size = F.floor(percent * per_score.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar() / 100)
    reached = better.filter(F.col("better") < size)
    of_score = Window.partitionBy("score").orderBy("doc_id")
    ranked = (
        scored.filter(eligible)
        .join(reached, "score")
        .withColumn("rank", F.col("better") + F.row_number().over(of_score))
        .withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
        .drop("better")
    )
    rest = scored.filter(~eligible).unionByName(scored.filter(eligible).join(reached, "score", "left_anti"))
    return ranked.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``target`` has ``text``.  Of the documents with at least ``min_words`` words,
    ``percent`` percent are drawn, best scores first and ties by id.  A null text counts
    as empty, a null id as an empty one that sorts first.  Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    weighed = docs.select("doc_id", weigh(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    # A few numbers per document, read several times from here on.
    scored = durable(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    return rank_drawn(scored, percent, min_words)
