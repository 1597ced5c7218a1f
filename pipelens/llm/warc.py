"""WARC archives written and read by many tasks.

The same pages always give the same files.  Pages are divided into ranges of ids,
each range is written in order to one or more files, and a new file starts when
the compressed size would pass a limit.  A file is written under a temporary name
and renamed when it is whole, so a repeated task replaces a file by an equal one.
A manifest, written last, lists the files; an archive without one is incomplete.
"""

from __future__ import annotations

import gzip
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids looked at to divide pages into ranges; all pages are written.
SAMPLED_IDS = 10_000
ROWS_AT_ONCE = 500
MANIFEST = "manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name != _name(None) else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with all its headers; a revisit holds only the HTTP headers of its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=-._~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "WARC-Block-Digest": "sha1:" + b32encode(sha1(block).digest()).decode(),
        "WARC-Refers-To": _name(refers_to) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple]:
    """The records of an uncompressed archive, in the order of ``RECORD_SCHEMA``; wrong digests are errors."""
    while stream.readline():
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")) != "":
            name, value = line.split(": ", 1)
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, payload = block.split(b"\r\n\r\n", 1)
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        revisit = headers["WARC-Type"] == "revisit"
        digest = b32decode(headers["WARC-Payload-Digest"][5:])
        whole = b32decode(headers["WARC-Block-Digest"][5:]) == sha1(block).digest()
        if not whole or not revisit and (len(payload) != size or sha1(payload).digest() != digest):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        refers_to = _page(headers.get("WARC-Refers-To"))
        url = headers.get("WARC-Target-URI")
        yield _page(headers["WARC-Record-ID"]), url, headers["WARC-Type"], refers_to, size, digest.hex(), payload


class _Files:
    """A range's files, each under a temporary name until it is whole."""

    def __init__(self, folder: str, limit: int):
        self.store, self.folder = FileSystem.from_uri(folder)
        self.limit, self.out, self.shard, self.number = limit, None, None, 0

    def add(self, shard: int, record: bytes) -> Iterator[dict]:
        data = gzip.compress(record, mtime=0)
        if self.out and (shard != self.shard or self.size + len(data) > self.limit):
            yield self.close()
        if not self.out:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records = shard, 0, 0
            self.temporary = f"{self.folder}/.{uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary)
        self.out.write(data)
        self.size, self.records = self.size + len(data), self.records + 1

    def close(self) -> dict:
        self.out.close()
        self.out, name = None, f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
        self.store.move(self.temporary, f"{self.folder}/{name}")
        return {"file": name, "records": self.records, "bytes": self.size}


def _range_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Where each range of ids but the first begins, from ids chosen by their hash."""
    total = pages.agg(F.count("*").alias("rows"), F.sum(F.length("payload")).alias("bytes")).first()
    one_in = ceil(total.rows / SAMPLED_IDS) or 1
    ids = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(one_in)) == 0).select("page_id").dropna().collect()
    ids = np.unique([r.page_id for r in ids]).astype(np.int64)
    ranges = min(len(ids), ceil((total.bytes or 0) / shard_bytes)) or 1
    return ids[[len(ids) * k // ranges for k in range(1, ranges)]]


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "2024-01-01T00:00:00Z",
    shard_bytes: int = 16 << 20,
    file_bytes: int = 256 << 20,
    min_shared_bytes: int = 1000,
) -> None:
    """Write ``pages`` (``page_id`` long, ``url``, ``payload`` binary) to a new ``folder``.

    Of pages with equal payloads of ``min_shared_bytes`` or more, the one with the
    largest id keeps it and the others refer to it.  A null payload is empty.
    Repeated pages are all written.  ``folder`` is a URI that all executors reach.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    marked = pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    large = marked.filter(F.col("size") >= min_shared_bytes)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(kept, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    starts = _range_starts(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, side="right"), dtype="int32")

    # What a page refers to travels as a row of its own, just before the page, so that payloads move once.
    rows = pages.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
    notes = revisits.select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to"
    )
    ordered = (
        notes.unionByName(rows)
        .withColumn("shard", shard(F.coalesce("page_id", F.lit(0))))
        .repartition(len(starts) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "url")
    )
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, notes, done = _Files(folder, file_bytes), {}, []
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                    key = row["page_id"]
                    if row["payload"] is None:
                        notes = notes if key in notes else {key: {}}
                        notes[key][row["digest"]] = row["refers_to"]
                        continue
                    refers_to = notes[key].get(sha1(row["payload"]).hexdigest()) if key in notes else None
                    done += files.add(row["shard"], record_bytes(key, row["url"], row["payload"], refers_to, date))
        if files.out:
            done.append(files.close())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    written = ordered.mapInArrow(write, "file string, records long, bytes long")
    written.write.json(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a complete archive, with the columns of ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload, also for
    a revisit, whose ``payload`` is empty.  Without ``payloads`` that column is null.
    """
    files = spark.read.schema("file string, records long, bytes long").json(f"{folder}/{MANIFEST}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for name in batch["file"].to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in read_records(stream):
                        rows.append(record if payloads else (*record[:-1], None))
                        if len(rows) == ROWS_AT_ONCE:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)
