"""Web archives: WARC records in ZIP packages, written and read back in ranges.

A package holds two stored members: `archive/data.warc.gz`, one gzip member
per WARC record, and `indexes/index.cdx`, the offset and size of each record.
A reader takes the package's directory, then the index, then just the ranges
of the records it wants; nothing is extracted. The work is dealt out by ranges
of about equal size, so a large package is read by many tasks.

A page whose payload another page already holds is written as a `revisit`
record, which refers to that page and has no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read, stored
from tallyline.llm.zip_reader import STORED, data_start, members, read_range
from tallyline.sources.storage import run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
RANGE_BYTES = 8 << 20
_URN = "urn:page:"


def _record(page_id: str | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: str | None) -> bytes:
    """One WARC record; `payload` is None for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": f"<{_URN}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").split()) or None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if payload is not None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<{_URN}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) to packages in `folder`; returns their paths.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    smallest page_id is written in full and the others revisit it. Pages
    without an id are always written in full. A null html is an empty payload.
    Each task writes one package under a new name, so a repeated task leaves
    at worst a package that no path names.
    """
    body = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    full = body.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("page_id").alias("copies"))
    joined = body.join(full.where("copies > 1").drop("copies"), "digest", "left")
    refers_to = F.when((F.col("page_id") != F.col("first")) & (F.octet_length("html") >= least_bytes), F.col("first"))
    rows = joined.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", refers_to.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in chain([first], batches):
                    for page_id, url, html, original in batch.itertuples(index=False):
                        payload = html.encode()
                        record = _record(page_id, url, None if original is not None else payload, payload_digest(payload), len(payload), original)
                        packed = zlib.compress(record, 6, wbits=31)
                        records.write(packed)
                        index.append(f"{at} {len(packed)}\n")
                        at += len(packed)
            package.writestr(INDEX, "".join(index))
        yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return stored(rows.mapInPandas(write, "path string"), "web-archive-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the packages in `paths`: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload.

    The payload of a revisit is null; its digest and size are those of the
    full payload. A payload that doesn't match its digest is an error.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, file = fs.FileSystem.from_uri(path)
                with store.open_input_file(file) as archive:
                    found = {m.name: m for m in members(archive)}
                    if any(found[name].method != STORED for name in (RECORDS, INDEX)):
                        raise ValueError(f"{path} holds compressed members, which can't be read in ranges")
                    base = data_start(archive, found[RECORDS])
                    lines = read_range(archive, data_start(archive, found[INDEX]), found[INDEX].size).splitlines()
                sizes, start = [], None
                rows = []
                for line in lines:
                    offset, size = map(int, line.split())
                    start = offset if start is None else start
                    sizes.append(size)
                    if offset + size - start >= RANGE_BYTES:
                        rows.append((path, base + start, sizes))
                        sizes, start = [], None
                if sizes:
                    rows.append((path, base + start, sizes))
                yield pd.DataFrame(rows, columns=["path", "start", "sizes"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, sizes in batch.itertuples(index=False):
                store, file = fs.FileSystem.from_uri(path)
                with store.open_input_file(file) as archive:
                    data = read_range(archive, start, int(sum(sizes)))
                rows, at = [], 0
                for size in sizes:
                    rows.append(parse_record(zlib.decompress(data[at : at + size], wbits=31)))
                    at += size
                yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    placed = paths.mapInPandas(ranges, "path string, start long, sizes array<long>")
    # A number of partitions of its own keeps the short list of ranges from being read by one task.
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = placed.repartition(tasks, "path", "start")
    return spread.mapInPandas(records, "page_id string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary")


def parse_record(record: bytes) -> tuple:
    """(page_id, url, type, payload digest, payload size, refers_to, payload) of a WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    page = lambda name: fields[name][1:-1].removeprefix(_URN) or None if name in fields else None
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], digest, size, page("WARC-Refers-To"), payload if whole else None


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list each page's record."""
    pages = read(spark, root, "pages")
    records = read_archives(write_archives(pages, run_folder(spark, "web-archive")))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
