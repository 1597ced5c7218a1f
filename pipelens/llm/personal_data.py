"""Finding personal data by its anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs before a digit,
dots after a digit, neighbouring digits, the ``://`` of a web address and words that
announce an identifier.  From each anchor a small parser finds where the value starts
and ends and checks it.  No parser reads further than the value, so the time for a text
grows with its length.

Emails, network addresses, card and phone numbers are found wherever they stand; bank
accounts and social security numbers only behind a word that announces them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The first four kinds are complete by their patterns; the others depend on cues.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "ssn", "account")
PATTERN_KINDS = 4
SPANS = "array<struct<start:int,kind:int,end:int>>"

DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
IBAN = re.compile(r"[\s:#.]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
SSN = re.compile(r"[\s:#.]{0,4}((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])")
ACCOUNT = re.compile(r"(?: (?:number|no|nr))?[\s:#.]{0,4}([0-9]{6,17})(?![0-9])", re.IGNORECASE)

CUES = {"iban": "iban", "ssn": "ssn", "social security number": "ssn", "account": "account", "acct": "account"}
CUED = {"iban": IBAN, "ssn": SSN, "account": ACCOUNT}


@lru_cache
def anchors() -> ahocorasick.Automaton:
    """All anchors, each with the kind of value that it belongs to."""
    found = {"@": "email", "://": "login"}
    found |= {f"+{d}": "phone" for d in DIGITS} | {f"{d}.": "ip" for d in DIGITS}
    found |= {f"{a}{gap}{b}": "card" for a in DIGITS for b in DIGITS for gap in ("", " ", "-")}
    for cue, kind in CUES.items():
        found |= {cue: kind, cue.upper(): kind, cue.capitalize(): kind}
    automaton = ahocorasick.Automaton()
    for anchor, kind in found.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid_iban(value: str) -> bool:
    plain = value.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def walk_back(text: str, at: int, allowed: frozenset[str], least: int) -> int:
    """The start of the run of allowed characters that ends before ``at``."""
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of all personal data, by start, then kind.

    Values of one kind never overlap.  A value that fails its check still uses up its
    characters.
    """
    if not text:
        return []
    spans, ends = [], dict.fromkeys(KINDS, 0)
    for last, (kind, width) in anchors().iter(text):
        at, least = last + 1 - width, ends[kind]
        if at < least:
            if kind != "ip" and kind != "card":
                continue
            at = least  # the rest of a run of digits may start a new value
            if last < at or text[at] not in DIGITS:
                continue
        if kind == "email":
            start, match = walk_back(text, at, LOCAL_PART, least), DOMAIN.match(text, at)
            good = match is not None and start < at
        elif kind == "ip":
            start = walk_back(text, at, frozenset(DIGITS), least)
            match = ADDRESS.match(text, start)
            good = match is not None and all(len(n) <= 3 and int(n) <= 255 for n in (g.lstrip("0") or "0" for g in match.groups()))
        elif kind == "card":
            start, match = at, NUMBER.match(text, at)
            digits = match[0].replace(" ", "").replace("-", "") if match else ""
            good = 14 <= len(digits) <= 19 and luhn(digits)
        elif kind == "phone":
            start, match = at, PHONE.match(text, at)
            good = match is not None and 10 <= sum(c in DIGITS for c in match[0]) <= 15
        elif kind == "login":
            start, match = walk_back(text, at, SCHEME, least), LOGIN.match(text, at)
            good = match is not None and start < at
        else:
            match = CUED[kind].match(text, last + 1)
            start = match.start(1) if match else 0
            good = match is not None and (kind != "iban" or valid_iban(match[1]))
        if match is None or (kind == "email" and not good):
            continue
        ends[kind] = match.end()
        if good:
            spans.append((start, KINDS.index(kind), match.end()))
    return sorted(spans)


def personal_spans(text: Column) -> Column:
    """The spans of all personal data in a text; none for a null or empty one.

    A span has ``start``, ``kind`` (a place in ``KINDS``) and ``end`` (exclusive), in
    characters.  Spans are sorted by start, then kind.
    """

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_spans(text) for text in texts], dtype=object)

    return find(text)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    described = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(described, ",")
