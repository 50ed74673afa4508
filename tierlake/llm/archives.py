"""Web archives packaged in ZIP files: written per partition, read record by record.

A package holds ``archive/data.warc.gz``, in which every record is a gzip member
of its own, and ``indexes/index.cdxj`` with the place of each record. Both are
stored without compression by the ZIP, so the reader finds them in the central
directory and reads single records by their range; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import text_key
from tierlake.session import cut_lineage
from tierlake.sources.landing import arrow_filesystem

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 5
BATCH_BYTES = 32 << 20
TASK_BYTES, RANGE_BYTES = 4 << 20, 1 << 20  # packed bytes that a task reads, and that it reads in a row

RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; with ``first``, a revisit that has the HTTP headers only."""
    block = (HTTP % len(payload)).encode() + (payload if first is None else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name(page),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if first is None else name(first),
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """A record as a row of ``RECORDS``; a revisit's payload is NULL."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    kind = fields["WARC-Type"]
    return (fields["WARC-Record-ID"], kind, fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"], size, fields.get("WARC-Refers-To"), payload if kind == "response" else None)


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in packages under ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is stored as a response and the others as revisits to it. A NULL
    html is an empty payload. Rows that repeat that smallest id are responses too,
    and so are rows without an id if no row with that payload has one.

    A package left by a task that failed is not among the returned paths; read
    those, not the folder.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marks = pages.select("page_id", text_key("html").alias("_text"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= least_bytes)
    firsts = marks.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only ids and digests meet by payload; the pages themselves are dealt out by id.
    revisits = marks.join(firsts, "digest").where("page_id > first OR page_id IS NULL AND first IS NOT NULL").select(F.coalesce("page_id", F.lit(-1)).alias("_page"), "_text", "first").distinct()
    rows = pages.withColumns({"_page": F.coalesce("page_id", F.lit(-1)), "_text": text_key("html")}).join(revisits, ["_page", "_text"], "left")

    def package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next((b for b in batches if len(b)), None)
        if first_batch is None:
            return
        system, root = arrow_filesystem(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.wacz"
        index, at = [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for batch in chain([first_batch], batches):
                    at = _append(data, batch, date, index, at)
            with archive.open(INDEX, "w", force_zip64=True) as places:
                for line in index:
                    places.write(line)
        yield pa.record_batch({"path": [f"{folder.rstrip('/')}/{name}"], "records": [len(index)]})

    return cut_lineage(rows.select("page_id", "url", "html", "first").mapInArrow(package, "path string, records long"))


def _append(data, batch: pa.RecordBatch, date: str, index: list[bytes], at: int) -> int:
    """Write a batch's records and note their places; returns where the next one starts."""
    for page, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first")), strict=True):
        packed = gzip.compress(record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), first.as_py(), date), GZIP_LEVEL, mtime=0)
        data.write(packed)
        index.append(f"{page.as_py()} {json.dumps({'offset': at, 'length': len(packed)})}\n".encode())
        at += len(packed)
    return at


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to (offset, length).

    ``file`` needs ``read_at(length, offset)``. Reads the end record, its ZIP64
    forerunner if any field overflows, and the central directory.
    """
    start = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        (at,) = struct.unpack("<Q", file.read_at(8, start + end - 20 + 8))
        count, length, offset = struct.unpack("<QQQ", file.read_at(24, at + 32))
    directory, members, at = file.read_at(length, offset), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + n :]
        at += 46 + name_size + extra_size + comment_size
        if method == 0:
            members[name] = (header, packed)
    return members


def _data_start(file, header: int) -> int:
    name_size, extra_size = struct.unpack("<HH", file.read_at(4, header + 26))
    return header + 30 + name_size + extra_size


def read(packages: DataFrame) -> DataFrame:
    """The records of all packages whose ``path`` is given, as ``RECORDS``.

    Record places are read from the indexes first and then dealt out evenly, so
    one large package is read by many tasks.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, name = arrow_filesystem(path)
            with system.open_input_file(name) as file:
                members = stored_members(file, file.size())
                data = _data_start(file, members[DATA][0])
                at, left = _data_start(file, members[INDEX][0]), members[INDEX][1]
                rest = b""
                while left:
                    chunk = file.read_at(min(left, 1 << 22), at)
                    at, left = at + len(chunk), left - len(chunk)
                    *lines, rest = (rest + chunk).split(b"\n")
                    found = [json.loads(line.split(b" ", 1)[1]) for line in lines]
                    yield pa.record_batch({"path": [path] * len(found), "at": pa.array([data + x["offset"] for x in found], pa.int64()), "size": pa.array([x["length"] for x in found], pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        names = [x.split()[0] for x in RECORDS.split(", ")]
        ready = lambda rows: pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds, strict=True)], names)
        open_path, file = None, None
        for batch in batches:
            rows, held = [], 0
            for path, at, size in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "size")), strict=True):
                if path != open_path:
                    if file:
                        file.close()
                    system, name = arrow_filesystem(path)
                    open_path, file = path, system.open_input_file(name)
                data = gzip.decompress(file.read_at(size, at))
                rows.append(parse(data))
                held += len(data)
                if held > BATCH_BYTES:
                    yield ready(rows)
                    rows, held = [], 0
            if rows:
                yield ready(rows)
        if file:
            file.close()

    found = cut_lineage(packages.select("path").mapInArrow(places, "path string, at long, size long"))
    # The list of places is small, the records aren't: their bytes tell how many tasks to deal them to.
    tasks = 1 + (found.agg(F.sum("size")).head()[0] or 0) // TASK_BYTES
    spread = found.repartition(tasks, "path", F.expr(f"at DIV {RANGE_BYTES}")).sortWithinPartitions("path", "at")
    return spread.mapInArrow(records, RECORDS)
