"""Finding secrets: known formats by pattern, and other random strings by how
likely their characters follow each other.

Two first-order Markov models of characters are trained on labelled samples, one
on random strings such as keys, one on ordinary identifiers.  A token is taken
for a secret when the ratio of its likelihoods outweighs how rare secrets are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

TOKEN = "[A-Za-z0-9+/_=-]"
# Tokens from this length on train the model of ordinary identifiers.
IDENTIFIER_CHARS = 12
# Tokens from this length on are judged.  The shorter a random string, the less its characters
# tell: of those with 8, about half are found, with 12 four in five, with 20 nearly all.
JUDGED_CHARS = 8
# How many tokens there are for one secret.
TOKENS_PER_SECRET = 100_000
# The characters of a token lie between these two.
FIRST_CHAR, CHARS = ord("+"), ord("z") - ord("+") + 1

SPAN = "array<struct<start:int,kind:int,end:int>>"

# Long texts are searched in pieces of about so many characters.  A piece ends only where
# no secret can go on: after a character that none contains, or after a space that does
# not stand around the sign of an assignment.
PIECE_CHARS = 2000
PIECE_END = r"""(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?!\x20*[:=]))"""
PIECE = r"(?s).{%d,}?%s|(?s).+" % (PIECE_CHARS, PIECE_END)


def _spans(text: Column, pattern: str, kind: int, long_enough=None) -> Column:
    """Start, kind and end (in characters, end exclusive) of a pattern's matches.

    Splitting a text by a pattern leaves what lies between its matches, so the
    lengths of both give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if long_enough else found
    parts = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("gap"), value.alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        added = F.concat(state["spans"], F.array(span))
        if long_enough:
            added = F.when(F.length(part["value"]) >= long_enough, added).otherwise(state["spans"])
        return F.struct(end.alias("at"), added.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    none = F.array().cast(SPAN)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, step)["spans"]).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the known formats, by start and then kind."""
    return F.sort_array(
        F.concat(_spans(text, ASSIGNMENT, 0, long_enough=8), _spans(text, ACCESS_KEY, 1), _spans(text, HEX_KEY, 2))
    )


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples for ``train_ratios`` from a corpus: ``string`` and ``is_random``.

    The values found by the known formats are random, in either case of letters.
    The long tokens of all texts without such a value are ordinary.
    """
    text = F.coalesce("text", F.lit(""))
    key = f"{ACCESS_KEY}|{HEX_KEY}"
    has_key = F.regexp_like(text, F.lit(key))
    keys = F.regexp_extract_all(text, F.lit(key), F.lit(0))
    tokens = F.regexp_extract_all(text, F.lit(TOKEN + "{%d,}" % IDENTIFIER_CHARS), F.lit(0))

    def labelled(strings: Column, is_random: bool) -> Column:
        return F.transform(strings, lambda s: F.struct(F.lit(is_random).alias("is_random"), s.alias("string")))

    # The label comes with each string: beside the explode, the whole text would be searched again for every string.
    both_cases = F.concat(keys, F.transform(keys, F.upper))
    samples = F.when(has_key, labelled(both_cases, True)).otherwise(labelled(tokens, False))
    return docs.select(F.explode(samples).alias("sample")).select("sample.*")


def train_ratios(samples: DataFrame) -> list[float]:
    """For each two characters in a row, the log of how much likelier the second
    is after the first in a random string than in an ordinary one.

    ``samples`` has ``string`` and ``is_random``.  Unseen pairs count once in both
    models.  Without samples all ratios are 0.
    """
    chars = F.split("string", "")
    following = F.slice(chars, F.lit(2), F.length("string"))
    pairs = samples.select("is_random", F.explode(F.zip_with(chars, following, lambda a, b: F.concat(a, b))).alias("pair"))
    # At most two counts for each pair of characters in the alphabet.
    counts = pairs.filter(F.length("pair") == 2).groupBy("is_random", "pair").count().collect()
    seen, after = Counter(), Counter()
    for row in counts:
        first, second = (ord(c) - FIRST_CHAR for c in row.pair)
        seen[row.is_random, first, second] += row["count"]
        after[row.is_random, first] += row["count"]

    def chance(is_random: bool, first: int, second: int) -> float:
        return (seen[is_random, first, second] + 1) / (after[is_random, first] + CHARS)

    places = range(CHARS)
    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in places for b in places]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def random_spans(text: Column, ratios: list[float], known: Column) -> Column:
    """Spans of tokens that look random and overlap no ``known`` span."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    pattern = TOKEN + "{%d,}" % JUDGED_CHARS

    def follow(state: Column, char: Column) -> Column:
        code = F.ascii(char) - FIRST_CHAR
        ratio = F.when(state["last"] >= 0, F.get(table, state["last"] * CHARS + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["ratio"] + ratio).alias("ratio"))

    def looks_random(token: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("ratio"))
        return F.aggregate(F.split(token, ""), start, follow)["ratio"] > math.log(TOKENS_PER_SECRET)

    def free(span: Column) -> Column:
        return ~F.exists(known, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tokens = F.arrays_zip(_spans(text, pattern, len(KINDS) - 1).alias("span"), found.alias("token"))
    random = F.filter(tokens, lambda t: looks_random(t["token"]) & free(t["span"]))["span"]
    # Few texts hold such a token, and only in those do the places of all tokens matter.
    return F.when(F.exists(found, looks_random), random).otherwise(F.array().cast(SPAN))


def pieces(text: Column) -> Column:
    """A text in pieces that no secret crosses, each with its ``start`` and ``text``."""

    def step(state: Column, piece: Column) -> Column:
        placed = F.struct(state["at"].alias("start"), piece.alias("text"))
        return F.struct(
            (state["at"] + F.length(piece)).alias("at"), F.concat(state["placed"], F.array(placed)).alias("placed")
        )

    nothing = F.array().cast("array<struct<start:int,text:string>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("placed"))
    whole = F.array(F.struct(F.lit(0).alias("start"), text.alias("text")))
    cut = F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), start, step)["placed"]
    return F.when(F.length(text) > PIECE_CHARS, cut).otherwise(whole)


def piece_spans(text: Column, ratios: list[float]) -> Column:
    """``known`` and ``secrets`` of one piece, as in ``find_secrets``."""

    def with_random(known: Column) -> Column:
        found = F.sort_array(F.concat(known, random_spans(text, ratios, known)))
        return F.struct(known.alias("known"), found.alias("secrets"))

    return bind(pattern_spans(text), with_random)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``known`` and ``secrets``: the spans of the known formats, and
    those with the random-looking tokens added.

    A span has ``start``, ``kind`` (a place in ``KINDS``) and ``end``, in characters.
    Spans are sorted by start, then kind.  A null text has none.  Columns of ``docs``
    with these two names are replaced.
    """

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end")),
        )

    def found(piece: Column) -> Column:
        return bind(
            piece_spans(piece["text"], ratios),
            lambda f: F.struct(
                moved(f["known"], piece["start"]).alias("known"), moved(f["secrets"], piece["start"]).alias("secrets")
            ),
        )

    searched = F.transform(pieces(F.coalesce("text", F.lit(""))), found)
    both = bind(searched, lambda f: F.struct(F.flatten(f["known"]).alias("known"), F.flatten(f["secrets"]).alias("secrets")))
    found_in = docs.drop("known", "secrets").withColumn("__found", both)
    return found_in.withColumns({"known": F.col("__found.known"), "secrets": F.col("__found.secrets")}).drop("__found")


def redact_secrets(text: Column, ratios: list[float], mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mark``, piece by piece; a null text stays null."""
    cleaned = F.transform(pieces(text), lambda p: redact(p["text"], piece_spans(p["text"], ratios)["secrets"], mark))
    return F.when(text.isNotNull(), F.array_join(cleaned, ""))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["done"], F.array(gap, F.lit(mark)))).otherwise(state["done"]).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    cut = F.aggregate(
        spans,
        start,
        step,
        lambda end: F.concat(F.array_join(end["done"], ""), F.substring(text, end["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)
