"""Round trips through archives on disk."""

import gzip
import os
from hashlib import sha1

import pytest
from pyspark.errors import AnalysisException

from pipelens.llm.warc import read_archive, read_records, write_archive


def made_up_pages():
    payloads = [b"x" * 1000, b"x" * 1000, b"x" * 999, b"x" * 999, b"", None, b"\r\n\r\nWARC/1.1\r\n" * 200, os.urandom(3_000_000)]
    payloads += [b"page %d " % (k % 40) * 300 for k in range(400)]
    urls = ["http://a.example/é b", None, "http://a.example/\r\nX: y", ""]
    return [(k * 7 - 100, urls[k % 4], None if p is None else bytearray(p)) for k, p in enumerate(payloads)]


def test_round_trip(spark, tmp_path):
    rows = [*made_up_pages(), (None, "no id", bytearray(b"y" * 2000)), made_up_pages()[1]]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    largest = {}
    for page_id, _, payload in rows:
        if page_id is not None and len(payload or b"") >= 1000:
            largest[bytes(payload)] = max(page_id, largest.get(bytes(payload), page_id))
    expected = []
    for page_id, _, payload in rows:
        payload = bytes(payload or b"")
        original = largest.get(payload, page_id)
        revisit = page_id is not None and original != page_id
        kind = ("revisit", original, b"") if revisit else ("response", None, payload)
        expected.append((page_id, len(payload), sha1(payload).hexdigest(), *kind))

    folders = [f"file://{tmp_path}/{name}" for name in ("one", "two")]
    write_archive(pages, folders[0], shard_bytes=500_000, file_bytes=20_000)
    write_archive(pages.repartition(5), folders[1], shard_bytes=500_000, file_bytes=20_000)
    found = read_archive(spark, folders[0]).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(
        ((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in found), key=key
    ) == sorted(expected, key=key)

    names = [sorted(f for f in os.listdir(tmp_path / n) if f.startswith("pages-")) for n in ("one", "two")]
    assert names[0] == names[1] and len(names[0]) > 5
    for name in names[0]:
        assert (tmp_path / "one" / name).read_bytes() == (tmp_path / "two" / name).read_bytes()


def test_damage_and_missing_manifest(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", bytearray(b"payload"))], "page_id long, url string, payload binary")
    write_archive(pages, f"file://{tmp_path}/whole")
    name = next(f for f in os.listdir(tmp_path / "whole") if f.startswith("pages-"))
    data = gzip.decompress((tmp_path / "whole" / name).read_bytes()).replace(b"payload\r\n", b"pAyload\r\n")
    (tmp_path / "damaged").write_bytes(data)
    with (tmp_path / "damaged").open("rb") as stream, pytest.raises(ValueError, match="damaged"):
        list(read_records(stream))
    with pytest.raises(AnalysisException):
        read_archive(spark, f"file://{tmp_path}/missing")


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    write_archive(pages, f"file://{tmp_path}/empty")
    assert read_archive(spark, f"file://{tmp_path}/empty").count() == 0
