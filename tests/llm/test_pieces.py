"""Ids and decoded texts against the sentencepiece library."""

import random

from sentencepiece import SentencePieceProcessor

from pipelens.llm import pieces
from pipelens.llm.jobs import piece_model


def odd_texts():
    rng = random.Random(1)
    parts = ["the", " ", "  ", "ing", "\n", "é", "𝄞", "▁", "ﬁ", "<0x0A>", "<s>", "1234", "\x00", "'s", "ßen", "日本", ".", "AAAA"]
    return [None, "", " ", "▁", "a" * 3000, " " * 500, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500))]


def test_equals_the_library(spark, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 300)
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_proto=piece_model())
    found = {r.doc_id: r for r in pieces.encode_and_decode(docs, piece_model()).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (found[k].ids, found[k].decoded) == (ids, library.decode(ids))
    assert pieces.encode_and_decode(docs.limit(0), piece_model()).count() == 0


def test_merges_follow_the_scores():
    merger = pieces.Merger(piece_model())
    library = merger.library
    for text in filter(None, odd_texts()):
        assert list(merger.merge(library.normalize(text))) == library.encode(text)
