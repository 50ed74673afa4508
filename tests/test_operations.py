"""Operational reports against SQL and hand-built rows."""

from __future__ import annotations

import hashlib

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.plans import operations


@pytest.mark.parametrize("name", ["landed_file_verification", "charge_breakdown_check", "zone_hourly_balance", "report_tables", "peak_trips_under_way"])
def test_matches_sql(spark, medium, name):
    sql = getattr(operations, f"{name.upper()}_SQL")
    assert_same_rows(rows_of(getattr(operations, name)(spark, medium)), duck_rows(sql, medium))


def test_damaged_files_stop_a_load(spark):
    # Made-up files: one cut short, one with changed bytes.
    md5 = lambda data: hashlib.md5(data).hexdigest()
    manifest = [(1, "a", 3, md5(b"abc").upper()), (1, "a", 3, md5(b"abc").upper()), (2, "b", 3, md5(b"abc")), (3, "c", 3, md5(b"abc")), (4, "d", None, None), (5, "e", 0, None)]
    files = [(1, b"abc"), (2, b"ab"), (3, b"abd"), (4, b""), (9, b"?")]
    verified = operations.verify_files(
        spark.createDataFrame(manifest, "file_id long, file_name string, size_bytes long, checksum string"),
        spark.createDataFrame(files, "file_id long, content binary"),
    )
    assert {r.file_id: r.status for r in verified.collect()} == {1: "ok", 2: "wrong_size", 3: "wrong_checksum", 4: "unverified", 5: "missing"}
    with pytest.raises(operations.DamagedFilesError, match=r"b \(wrong_size\), c \(wrong_checksum\)"):
        operations.require_intact(verified)
    operations.require_intact(verified.where("file_id NOT IN (2, 3)"))


def test_peak_counts_trips_past_midnight_and_not_those_that_meet(spark):
    # Made-up trips: three that overlap in pairs, one past midnight, one of no length.
    times = [("01 10:00", "01 10:20"), ("01 10:10", "01 10:30"), ("01 10:20", "01 10:40"), ("01 23:50", "02 00:10"), ("03 08:00", "03 08:00")]
    rows = spark.createDataFrame(times, "a string, b string").selectExpr(
        *(f"to_timestamp_ntz('2023-01-' || {c} || ':00') AS tpep_{name}_datetime" for c, name in (("a", "pickup"), ("b", "dropoff")))
    )
    found = operations.peak_under_way(rows, "2023-01-01", "2023-01-04").orderBy("trip_date").collect()
    assert [(r.trip_date.day, r.peak_trips, f"{r.first_peak_at:%H:%M}") for r in found] == [(1, 2, "10:10"), (2, 1, "00:00"), (3, 0, "00:00")]
