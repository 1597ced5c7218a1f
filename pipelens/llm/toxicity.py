"""Toxicity scores from subword embeddings.

A text is a bag of the character n-grams of its words.  The average of their
vectors goes through a linear softmax, and both are trained together.  A
misspelling unseen in training shares most of its n-grams, and so their vectors,
with the known word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
DIMENSIONS = 4
# An n-gram counts by how much more often than usual it occurs.  This keeps very
# rare ones, which training could only learn by heart, from counting much.
RARE = 1e-5
GAIN = 3.0
# Words whose scores a worker remembers.
REMEMBERED = 300_000


def subwords(word: str) -> list[int]:
    """Hash buckets of a word's character n-grams, its ends marked."""
    marked = f"<{word}>"
    return [
        crc32(marked[k : k + size].encode("utf-8", "surrogatepass")) % BUCKETS
        for size in SIZES
        for k in range(max(1, len(marked) - size + 1))
    ]


def split(text: str | None) -> list[str]:
    return (text or "").lower().split()


@dataclass
class Bags:
    """Texts as weighted buckets, one after the other; text k ends before ``ends[k]``."""

    buckets: np.ndarray
    weights: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, bags: pa.ChunkedArray, order: np.ndarray) -> Bags:
        """From a column of ``text_bags``, its rows in another order."""
        rows = bags.combine_chunks().take(pa.array(order))
        buckets, weights = rows.field("buckets"), rows.field("weights")
        return cls(buckets.flatten().to_numpy(), weights.flatten().to_numpy(), np.cumsum(pc.list_value_length(buckets)))

    def some(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets, weights and the text number of each, for a range of texts."""
        starts = np.concatenate([[0], self.ends])
        part = slice(starts[first], starts[last])
        return self.buckets[part], self.weights[part], np.repeat(np.arange(last - first), np.diff(starts[first : last + 1]))


def text_bags(text: Column) -> Column:
    """A text as the ``buckets`` of its n-grams and their ``weights``, which add up to 1.

    However long the text, there are no more of them than buckets.
    """

    @F.pandas_udf("buckets array<int>, weights array<float>")
    def of(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, list[int]] = {}
        rows = []
        for text in texts:
            bag = Counter()
            for word, n in Counter(split(text)).items():
                if word not in known:
                    known[word] = subwords(word)
                for bucket in known[word]:
                    bag[bucket] += n
            weights = np.fromiter(bag.values(), np.float32, len(bag)) / max(1, bag.total())
            rows.append((np.fromiter(bag.keys(), np.int32, len(bag)), weights))
        return pd.DataFrame(rows, columns=["buckets", "weights"])

    return of(text)


def train(texts: pa.ChunkedArray, toxic: np.ndarray, passes: int = 8, batch: int = 50, rate: float = 0.05) -> np.ndarray:
    """How much each bucket in a text's average speaks for toxicity, the bias last.

    ``texts`` is a column of ``text_bags``.
    Embeddings and the softmax over two classes are fitted jointly by gradient
    descent.  As both are linear, their product is all that scoring needs.
    """
    rng = np.random.default_rng(0)
    if len(np.unique(toxic)) < 2:  # nothing to tell apart
        return np.append(np.zeros(BUCKETS), 10.0 if 1 in toxic else -10.0)
    order = rng.permutation(len(texts))
    bags, marks = Bags.of(texts, order), toxic[order]
    usual = np.bincount(bags.buckets, bags.weights, BUCKETS) / len(texts)
    scale = (GAIN / np.sqrt(usual + RARE)).astype(np.float32)

    embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = 0.5 * rng.choice([-1, 1], (DIMENSIONS, 1)) * np.array([[-1, 1]])
    bias = np.log([1 - marks.mean(), marks.mean()])
    starts = range(0, len(texts), batch)
    steps = iter(np.linspace(rate, 0, passes * len(starts), endpoint=False))
    for _ in range(passes):
        for first in rng.permutation(starts):
            last = min(first + batch, len(texts))
            buckets, weights, owner = bags.some(first, last)
            weights = weights * scale[buckets]
            parts = embeddings[buckets] * weights[:, None]
            average = np.stack([np.bincount(owner, parts[:, d], last - first) for d in range(DIMENSIONS)], axis=1)
            logits = average @ softmax + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chances / chances.sum(axis=1, keepdims=True) - np.eye(2)[marks[first:last]]
            back, step = (error @ softmax.T)[owner] * weights[:, None], next(steps)
            for d in range(DIMENSIONS):
                embeddings[:, d] -= step * np.bincount(buckets, back[:, d], BUCKETS)
            softmax -= 0.1 * step * average.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
    return np.append(scale * (embeddings @ (softmax[:, 1] - softmax[:, 0])), bias[1] - bias[0])


def toxicity(text: Column, model: np.ndarray) -> Column:
    """The chance that a text is toxic; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.tolist()
        known: dict[str, tuple[float, int]] = {}
        for texts in batches:
            logits = []
            for text in texts:
                total, n = 0.0, 0
                for word in split(text):
                    found = known.get(word)
                    if found is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        buckets = subwords(word)
                        found = known[word] = sum(map(weights.__getitem__, buckets)), len(buckets)
                    total += found[0]
                    n += found[1]
                logits.append(total / max(1, n) + weights[-1])
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))), dtype="float64")

    return score(text)


def train_on(docs: DataFrame, labels: DataFrame, max_texts: int = 4000) -> np.ndarray:
    """A model from at most ``max_texts`` labelled texts, always the same ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored.
    """
    chosen = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Texts stay on the executors; a bag is at most half a megabyte, and mostly a few kilobytes.
    rows = labelled.select("doc_id", F.xxhash64("text").alias("hash"), text_bags(F.col("text")).alias("bag"), "toxic").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("hash", "ascending")])
    return train(rows["bag"], rows["toxic"].to_numpy())
