"""Finding benchmark passages in training texts, changed words included.

A mask selects some of the next few words and ignores the others.  The words it
selects are hashed at every position of the benchmark items and of the texts.
Equal hashes place an item over a text, and comparing all of the item's words
there decides: either most of them agree, or a long enough stretch does.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipelens.llm.texts import split_words

# Masks by the least number of words of the items that they are for; 1 selects a word, 0
# ignores it.  From five words on, an item is found whichever fifth of its words is changed.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1101", "1011"),
    7: ("110011", "11101"),
    16: ("110101001", "1100100011", "11101100"),
}
SPAN = max(len(mask) for masks in MASKS.values() for mask in masks)
# Hashes of benchmark items that are sent to every executor at a time.
HASHES_AT_ONCE = 1_000_000
# This many words in a stretch of an item are a leak, however long the item is.
STRETCH_WORDS = 8


def _mask_class(item_words: Column) -> Column:
    """The key in ``MASKS`` for an item of so many words."""
    return F.array_max(F.filter(F.lit([*MASKS]), lambda least: least <= item_words))


def _masked_hashes(rows: DataFrame, keep: list[str], classes: list[int], own_class: bool = False) -> DataFrame:
    """The ``keep`` columns, a position ``at`` in ``words`` and a ``hash`` for each mask that fits there.

    Masks are those of all ``classes``, or with ``own_class`` only of the row's ``mask_class``.
    """
    kept = [*keep, "mask_class"] if own_class else keep
    shifted = [F.slice("words", F.lit(k + 1), F.size("words")).alias(f"w{k}") for k in range(SPAN)]
    positions = rows.select(*kept, F.posexplode(F.arrays_zip(*shifted)).alias("at", "next"))

    def hashed(mask: str, of: int) -> Column:
        chosen = [F.col(f"next.w{k}") for k, used in enumerate(mask) if used == "1"]
        fits = F.col(f"next.w{len(mask) - 1}").isNotNull()
        return F.when(fits & (F.col("mask_class") == of) if own_class else fits, F.xxhash64(F.lit(mask), *chosen))

    hashes = F.array(*(hashed(mask, of) for of in classes for mask in MASKS[of]))
    return positions.select(*keep, "at", F.explode(hashes).alias("hash")).filter("hash is not null")


def _longest_stretch(equal: Column, min_share: float) -> Column:
    """The most equal words in a stretch that goes on while at least ``min_share`` of its words are equal."""
    def step(state: Column, same: Column) -> Column:
        score = state["score"] + F.when(same, 1 - min_share).otherwise(-min_share)
        words = F.when(score < -1e-9, 0).otherwise(state["words"] + same.cast("int"))
        return F.struct(
            F.greatest(score, F.lit(0.0)).alias("score"), words.alias("words"), F.greatest(state["most"], words).alias("most")
        )

    start = F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("words"), F.lit(0).alias("most"))
    return F.aggregate(equal, start, step)["most"]


def benchmark_passages(
    docs: DataFrame, items: DataFrame, min_share: float = 0.8, stretch_words: int = STRETCH_WORDS
) -> DataFrame:
    """One row for each document and benchmark item that it holds, whole or in part.

    Columns are ``doc_id``, ``item_id``, ``start`` (the text's word where the item
    begins; negative if its beginning is cut off), ``same_words`` and
    ``item_words``.  An item is held if at least ``min_share`` of its words stand in
    place, whatever their case, or ``stretch_words`` of them in a stretch of which
    that share agrees.  Items of any length are found, even a single word, which may
    stand in very many texts.  Items without an id are never found, and neither are
    empty ones; null and empty texts hold nothing.
    """
    words = split_words(F.lower("text"))
    items = items.filter("item_id is not null").select("item_id", words.alias("words")).distinct()
    items = items.select("item_id", "words", F.size("words").alias("item_words"))
    items = items.withColumn("mask_class", _mask_class(F.col("item_words")))
    # Texts are hashed only by masks that some item needs.
    classes = [r[0] for r in items.select("mask_class").distinct().collect() if r[0]] or [max(MASKS)]
    seeds = _masked_hashes(items, ["item_id", "item_words"], sorted(classes), own_class=True).select(
        "item_id", "item_words", F.col("at").alias("item_at"), "hash"
    )
    blocks = max(1, ceil(seeds.count() / HASHES_AT_ONCE))
    texts = docs.select("doc_id", words.alias("words"))
    start = F.col("at") - F.col("item_at")
    passage = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("item_words") + F.least(start, F.lit(0)))

    def hits(block: int) -> DataFrame:
        some = seeds if blocks == 1 else seeds.filter(F.pmod("hash", F.lit(blocks)) == block)
        return (
            _masked_hashes(texts, ["doc_id", "words"], sorted(classes))
            .join(F.broadcast(some), "hash")
            .select("doc_id", "item_id", "item_words", start.alias("start"), passage.alias("passage"))
            .distinct()
        )

    placed = reduce(DataFrame.unionByName, map(hits, range(blocks)))
    beside = F.slice("words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("passage"))
    equal = F.zip_with("passage", beside, lambda a, b: a == b)
    return (
        placed.join(items.select("item_id", "item_words", "words"), ["item_id", "item_words"])
        .withColumn("equal", equal)
        .withColumn("same_words", F.size(F.filter("equal", lambda same: same)))
        .filter(
            (F.col("same_words") >= min_share * F.col("item_words"))
            | (_longest_stretch(F.col("equal"), min_share) >= stretch_words)
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("same_words", -F.col("start"), "item_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.same_words", "best.item_words")
    )
