"""Quality scores learned from preferences.

In the Bradley-Terry model one text is preferred to another with a chance that
depends on the difference of their scores.  A score is a weighted sum of figures
of the text, so the weights come from a logistic regression on differences of
figures between preferred and other texts.  The figures are a few counts of its
surface and the shares of its character pairs, hashed into buckets.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipelens.llm.texts import durable

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>!=@^~_+\\{}[]"
SURFACE = 6
BUCKETS = 128
FIGURES = SURFACE + BUCKETS
# Bytes of a text whose pairs are hashed at once, which bounds the memory.
BLOCK = 1 << 20


def pair_shares(data: bytes) -> np.ndarray:
    """The share of a text's pairs of neighbouring bytes, A to Z in lower case, in each bucket."""
    counts, lower = np.zeros(BUCKETS), np.frombuffer(data.lower(), np.uint8)
    for start in range(0, len(lower) - 1, BLOCK):
        part = lower[start : start + BLOCK + 1].astype(np.uint32)
        # The upper bits of the product depend on all bits of the pair.
        hashed = (part[:-1] * 256 + part[1:] + 1) * np.uint32(2654435761) >> np.uint32(25)
        counts += np.bincount(hashed, minlength=BUCKETS)
    return counts / max(1, len(lower) - 1)


def figures(text: str | None) -> np.ndarray:
    """Shares of capitals, digits and symbols, of distinct words, of words that repeat
    the one before, the length of a typical word, and ``pair_shares``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(FIGURES)
    share = [(len(data) - len(data.translate(None, chars))) / len(data) for chars in (CAPITALS, DIGITS, SYMBOLS)]
    repeats = sum(map(eq, words, words[1:])) / len(words)
    surface = [*share, len(set(words)) ** 0.5 / len(words) ** 0.5, repeats, min(1.0, len(data) / len(words) / 50)]
    return np.concatenate([surface, pair_shares(data)])


def fit_preferences(preferred: np.ndarray, others: np.ndarray, pairs: int = 20_000, steps: int = 400) -> np.ndarray:
    """Weights under which ``preferred`` rows beat ``others``, from random pairs in which every row occurs."""
    rng = np.random.default_rng(0)
    pairs = max(pairs, len(preferred), len(others))

    def dealt(rows: np.ndarray) -> np.ndarray:
        rounds = -(-pairs // len(rows))
        return rows[np.concatenate([rng.permutation(len(rows)) for _ in range(rounds)])[:pairs]]

    gaps = dealt(preferred) - dealt(others)
    scale = gaps.std(axis=0) + 1e-3
    gaps, weights = gaps / scale, np.zeros(gaps.shape[1])
    for _ in range(steps):
        doubt = 1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))
        weights += 1.0 * ((doubt @ gaps) / pairs - 1e-3 * weights)
    return weights / scale


def text_figures(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([figures(text) for text in texts])

    return of(text)


def quality(text: Column, weights: np.ndarray, cut: float, accept: float = 0.3) -> Column:
    """A text's quality between 0 and 1; ``accept`` and more lie above the cut-off.

    A null text scores like an empty one.
    """
    shift = np.log(accept / (1 - accept)) - cut

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = np.array([figures(text) for text in texts]).reshape(-1, FIGURES) @ weights
        return pd.Series(1 / (1 + np.exp(-np.clip(scores + shift, -500, 500))))

    return score(text)


def matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, FIGURES)


def share_weights(share: pa.Table) -> pa.Table:
    """``fit_preferences`` on a share of the labelled texts; no row if they are all of one kind."""
    share = share.combine_chunks()
    rows, quality = matrix(share["figures"].combine_chunks()), share["quality"].to_numpy()
    order = np.lexsort([*rows.T[:SURFACE], share["doc_id"].to_numpy()])
    rows, quality = rows[order], quality[order]
    good, poor = rows[quality == 1], rows[quality == 0]
    found = [(fit_preferences(good, poor), len(rows))] if len(good) and len(poor) else []
    return pa.table(
        {
            "share": pa.array([share["share"][0].as_py()] * len(found), pa.int64()),
            "weights": pa.array([weights for weights, _ in found], pa.list_(pa.float64())),
            "texts": pa.array([texts for _, texts in found], pa.int64()),
        }
    )


def fit_on(docs: DataFrame, labels: DataFrame, share_texts: int = 20_000) -> tuple[np.ndarray, float]:
    """Weights, and the cut-off score that as many labelled texts lie below as there are poor ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are ignored.  All
    labelled texts are learnt from, in shares of about ``share_texts``, and the weights are
    the mean of the shares' weights.  With only one kind of text nothing can be preferred,
    and no text is rejected.
    """
    labelled = (
        labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    # The figures are shorter than most texts, and always of one size, so they are what moves to the labels.
    described = docs.select("doc_id", text_figures(F.col("text")).alias("figures"))
    known = durable(described.join(labelled.hint("merge"), "doc_id"))
    total, poor = known.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, round(total / share_texts))))
    fitted = known.withColumn("share", share).groupBy("share").applyInArrow(
        share_weights, "share long, weights array<double>, texts long"
    )
    # A kilobyte for each share.
    shares = sorted(fitted.collect())
    if not shares:
        return np.zeros(FIGURES), -1.0
    weights = np.average([s.weights for s in shares], axis=0, weights=[s.texts for s in shares])

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(np.stack(rows) @ weights)

    # The scores next to the cut-off, exact to one text in 100,000.
    around = F.percentile_approx("score", [(poor - 0.5) / total, (poor + 0.5) / total], 100_000)
    return weights, float(np.mean(known.select(score("figures").alias("score")).agg(around).first()[0]))
