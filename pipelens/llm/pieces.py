"""SentencePiece encoding for vocabularies of merges (BPE).

A text starts as single characters.  An agenda holds each pair of neighbours that
forms a piece, best score first and leftmost among equals, and pairs merge in
that order until none is left.  Short words are merged many at a time, each with
its own agenda in a column of a matrix.  In each Arrow batch the sentencepiece
library encodes all strings that were new to the worker too, and any difference
is an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Encoded strings that a worker remembers.
REMEMBERED = 600_000
# Texts returned at a time, which bounds the memory of a batch.
TEXTS_AT_ONCE = 500
# Words up to this length are merged so many at a time.
SHORT = 30
WORDS_AT_ONCE = 4000


class ShortWords:
    """Merges short words whose characters are all pieces.

    Symbols are numbered from 1, best score first; 0 is no symbol.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        pieces = sorted(scores, key=scores.__getitem__, reverse=True)
        number = {piece: k for k, piece in enumerate(pieces, 1)}
        self.base = len(pieces) + 1
        joined = {
            number[piece[:cut]] * self.base + number[piece[cut:]]: k
            for piece, k in number.items()
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        }
        self.pairs = np.array([*sorted(joined), np.iinfo(np.int64).max])
        self.joined = np.array([*(joined[pair] for pair in self.pairs[:-1].tolist()), 0], dtype=np.int32)
        self.ids = np.array([0, *map(ids.__getitem__, pieces)])
        # Equal scores share a rank; no symbol ranks last.
        ranks = np.unique([-scores[piece] for piece in pieces], return_inverse=True)[1]
        self.ranks = np.array([len(pieces), *ranks], dtype=np.int32)
        self.characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self.number = np.zeros(0x110000, dtype=np.int32)
        for character in self.characters:
            self.number[ord(character)] = number[character]

    def take(self, word: str) -> bool:
        return len(word) <= SHORT and self.characters.issuperset(word)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that pairs merge into."""
        pairs = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], 0)

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word; row k + 1 of a matrix is for the words' character k."""
        codes = np.array(words).view(np.uint32).reshape(len(words), -1).T
        rows, width = np.arange(len(codes) + 2, dtype=np.int32)[:, None], len(codes) + 2
        symbols = np.pad(self.number[codes], ((1, 1), (0, 0)))
        pairs = np.zeros_like(symbols)
        pairs[:-1] = self.join(symbols[:-1], symbols[1:])
        # An entry is a pair's rank and then its row, so the smallest is the next to merge.
        agenda, none = self.ranks[pairs] * width + rows, self.ranks[0] * width
        before, after = np.repeat(rows - 1, len(words), axis=1), np.repeat(rows + 1, len(words), axis=1)
        while len(word := np.flatnonzero((best := agenda.min(axis=0)) < none)):
            left = best[word] % width
            right, previous = after[left, word], before[left, word]
            following = after[right, word]
            symbols[left, word], symbols[right, word] = pairs[left, word], 0
            after[left, word], before[following, word] = following, left
            agenda[right, word] = none
            for first, second in ((previous, left), (left, following)):
                pair = self.join(symbols[first, word], symbols[second, word])
                pairs[first, word], agenda[first, word] = pair, self.ranks[pair] * width + first
        used = symbols.T > 0
        ids, ends = self.ids[symbols.T[used]].tolist(), np.cumsum(used.sum(axis=1)).tolist()
        return [tuple(ids[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


class Merger:
    """Encodes texts with the vocabulary of a serialized model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        if not any(map(self.library.is_byte, ids)):
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = (self.library.is_byte, self.library.is_control, self.library.is_unknown)
        pieces = {self.library.id_to_piece(k): k for k in ids if not any(test(k) for test in special)}
        self.ids = pieces
        self.scores = {piece: self.library.get_score(k) for piece, k in pieces.items()}
        # No piece spans the start of a word, so words can be encoded one by one.
        by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.parts = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if by_word else r"(?s:.+)").findall
        self.short = ShortWords(self.ids, self.scores)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, string: str) -> tuple[int, ...]:
        symbols = list(string)
        last = len(symbols) - 1
        before, after = list(range(-1, last)), [*range(1, last + 1), -1]
        scores = self.scores
        agenda = []
        for k in range(last):
            piece = symbols[k] + symbols[k + 1]
            if piece in scores:
                agenda.append((-scores[piece], k, k + 1, piece))
        heapify(agenda)
        while agenda:
            _, left, right, piece = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(piece):
                continue  # one of the two has merged with another since
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                piece = symbols[left] + symbols[following]
                if piece in scores:
                    heappush(agenda, (-scores[piece], left, following, piece))
            if (previous := before[left]) >= 0:
                piece = symbols[previous] + symbols[left]
                if piece in scores:
                    heappush(agenda, (-scores[piece], previous, left, piece))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += (self.byte_ids[byte] for byte in symbol.encode())
        return tuple(found)

    def learn(self, strings: set[str]) -> None:
        """Encode new strings, and check them against the library."""
        new = [s for s in strings if s not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(strings)
        # Words of one length fill a matrix best.
        short = sorted(filter(self.short.take, new), key=len)
        for start in range(0, len(short), WORDS_AT_ONCE):
            words = short[start : start + WORDS_AT_ONCE]
            self.known.update(zip(words, self.short.merge(words), strict=True))
        self.known |= {s: self.merge(s) for s in new if s not in self.known}
        # The library puts a space before what it encodes, unless that is nothing.
        whole = [s for s in new if s[0] == SPACE and len(s) > 1]
        for string, ids in zip(whole, self.library.encode([s[1:] for s in whole], num_threads=1), strict=True):
            if self.known[string] != tuple(ids):
                raise ValueError(f"the library encodes {string!r} as {ids}, not {self.known[string]}")

    def encode(self, texts: list[str]) -> list[list[int]]:
        parts = [self.parts(self.library.normalize(text)) for text in texts]
        self.learn({part for words in parts for part in words})
        known = self.known
        return [[k for part in words for k in known[part]] for words in parts]


@lru_cache(maxsize=1)
def merger_of(model: bytes) -> Merger:
    """A worker's merger, which remembers strings from one task to the next."""
    return Merger(model)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for every row; a null text is an empty one.

    ``model`` is the content of a SentencePiece model file with merges and byte
    pieces.  No begin or end ids are added.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(model)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                ids = merger.encode([text or "" for text in some["text"].to_pylist()])
                decoded = merger.library.decode(ids, num_threads=1)
                columns = [some["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
