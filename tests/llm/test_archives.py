"""Archive packages: round trip, revisits, and directories beyond the ZIP limits."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pyarrow as pa

from tierlake.llm import archives


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://x.org/{i}", f"<p>{i % 7}é</p>\r\n\r\n" * (i % 7)) for i in range(60)]
    rows += [(90, None, None), (91, "http://a b\r\nX: y", ""), (None, "u", "alone"), (None, "u", None), (95, "u", "long " * 100_000), (3, "again", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS first", "2 AS digest").repartition(4)
    packages = archives.write(pages, f"file://{tmp_path}/pages")
    got = archives.read(packages).collect()
    assert len(got) == len(rows) and packages.selectExpr("sum(records)").head()[0] == len(rows)
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    expected = []
    for page, _, html in rows:
        payload, target = (html or "").encode(), first.get(html or "")
        new = page == target
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((name(page), "response" if new else "revisit", digest, len(payload), "" if new else name(target), payload if new else b""))
    assert sorted((r.record_id, r.record_type, r.payload_digest, r.payload_bytes, r.refers_to or "", bytes(r.payload or b"")) for r in got) == sorted(expected)
    assert archives.read(archives.write(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_small_payloads_are_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    got = archives.read(archives.write(pages, str(tmp_path), least_bytes=4)).collect()
    assert sorted((r.record_id, r.record_type) for r in got)[3] == ("<urn:page:4>", "revisit") and sum(r.record_type == "revisit" for r in got) == 1


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(66_000):
            archive.writestr(f"f{i}", b"")
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        with archive.open("last", "w", force_zip64=True) as file:
            file.write(b"here")
        archive.comment = b"a comment"
    file = pa.BufferReader(out.getvalue())
    members = archives.stored_members(file, file.size())
    assert len(members) == 66_001 and "packed" not in members
    header, size = members["last"]
    assert file.read_at(size, archives._data_start(file, header)) == b"here"


def test_records_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "TASK_BYTES", 4000)
    monkeypatch.setattr(archives, "RANGE_BYTES", 1000)
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(400)], "page_id long, url string, html string").coalesce(1)
    records = archives.read(archives.write(pages, str(tmp_path)))
    sizes = [n for n in records.rdd.glom().map(len).collect() if n]
    assert sum(sizes) == 400 and len(sizes) > 5
