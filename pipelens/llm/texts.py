"""What the corpus operators share: how texts split into words, how labelled
rows divide into folds, and where intermediate tables go."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipelens.session import checkpoint_root

# ASCII white space; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A row's fold, the same wherever and whenever it is computed."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def durable(df: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder, so that a lost
    executor costs no recomputation of what led to them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
