"""Landing source on hand-built drifted deliveries: listing, reading and fetching."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tierlake.operators.schema import MissingColumnsError
from tierlake.plans.trips import TRIP_SCHEMA
from tierlake.sources import landing

# Made up for the test: a few landed trips, each month's file drifting differently.
BASE = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, total_amount double, airport_fee double"
)


def month_rows(month):
    t = dt.datetime(2023, month, 3, 10, 0)
    return [
        (1, t, t + dt.timedelta(minutes=9), 1.0, 10.5, 1.25),
        (2, t, t + dt.timedelta(minutes=4), None, -3.0, 1.25),
        (2, None, t, 2.0, 7.0, 1.25),
    ]


def write_month(spark, folder, month, df):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage{month}")
    stage = f"{folder}/_stage{month}"
    part = [p for p in os.listdir(stage) if p.endswith(".parquet")][0]
    target = f"{folder}/landing/yellow_tripdata/year=2023/month={month:02d}"
    os.makedirs(target, exist_ok=True)
    os.replace(f"{stage}/{part}", f"{target}/yellow_tripdata_2023-{month:02d}.parquet")


@pytest.fixture(scope="module")
def landed_folder(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    for m in range(1, 6):
        df = spark.createDataFrame(month_rows(m), BASE)
        if m == 1:
            df = df.withColumnRenamed("VendorID", "vendorID")
        if m == 2:
            df = df.withColumnRenamed("airport_fee", "Airport_fee").withColumn(
                "passenger_count", F.col("passenger_count").cast("long"))
        if m == 3:
            df = df.drop("airport_fee")
        if m == 4:
            df = df.withColumn("unknown_fee", F.lit(0.5)).select(*reversed(df.columns + ["unknown_fee"]))
        write_month(spark, folder, m, df)
    stray = f"{folder}/landing/yellow_tripdata/year=2023/month=05/notes.txt"
    with open(stray, "w") as fh:
        fh.write("made up for the test\n")
    nested = f"{folder}/landing/yellow_tripdata/year=2023/month=05/extra"
    os.makedirs(nested, exist_ok=True)
    with open(f"{nested}/deep.parquet", "wb") as fh:
        fh.write(b"not a delivery")
    return folder


def test_discover_lists_only_two_level_parquet(spark, landed_folder):
    rows = landing.discover(spark, f"{landed_folder}/landing/yellow_tripdata").collect()
    assert sorted((r.file_year, r.file_month) for r in rows) == [(2023, m) for m in range(1, 6)]
    assert all(r.file_name.startswith("year=2023/month=") and r.size_bytes > 0 for r in rows)


def test_discover_empty_folder_fails(spark):
    with pytest.raises(FileNotFoundError):
        landing.discover(spark, tempfile.mkdtemp(prefix="empty-landing-"))


def test_read_landing_conforms_every_file(spark, landed_folder):
    df = landing.read_landing(spark, f"{landed_folder}/landing/yellow_tripdata", TRIP_SCHEMA)
    assert df.columns[:19] == [f.name for f in TRIP_SCHEMA.fields]
    assert dict(df.dtypes)["vendorid"] == "int"
    rows = df.collect()
    assert len(rows) == 15
    by_month = {}
    for r in rows:
        by_month.setdefault(r.file_month, []).append(r)
    assert {r.airport_fee for r in by_month[3]} == {None}
    assert {r.airport_fee for r in by_month[2]} == {1.25}
    assert sorted(r.passenger_count for r in by_month[2] if r.passenger_count is not None) == [1.0, 2.0]
    assert {r.vendorid for r in by_month[1]} == {1, 2}
    assert all(r.source_file.startswith("landing/yellow_tripdata/year=2023/month=") for r in rows)


def test_fetch_copies_then_skips_and_pends(spark, landed_folder):
    target = tempfile.mkdtemp(prefix="fetch-test-")
    manifest = spark.createDataFrame(
        [
            (2023, 1, "landing/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet", 10),
            (2023, 1, "landing/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet", 10),
            (2023, 6, "landing/yellow_tripdata/year=2023/month=06/yellow_tripdata_2023-06.parquet", None),
        ],
        "file_year int, file_month int, file_name string, size_bytes bigint",
    )
    first = {r.file_month: r.status for r in landing.run_fetch(manifest, landed_folder, target).collect()}
    assert first == {1: "copied", 6: "pending"}
    src = f"{landed_folder}/landing/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet"
    dst = f"{target}/landing/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet"
    assert open(src, "rb").read() == open(dst, "rb").read()
    second = {r.file_month: r.status for r in landing.run_fetch(manifest, landed_folder, target).collect()}
    assert second == {1: "skipped", 6: "pending"}


def test_fetch_failure_stops_the_run(spark, landed_folder):
    manifest = spark.createDataFrame(
        [(2023, 7, "landing/yellow_tripdata/year=2023/month=07/missing.parquet", 5)],
        "file_year int, file_month int, file_name string, size_bytes bigint",
    )
    with pytest.raises(Exception):
        landing.run_fetch(manifest, landed_folder, tempfile.mkdtemp(prefix="fetch-fail-"))


def test_file_announced_first_without_a_size_is_copied(spark, tmp_path):
    name = "yellow/year=2023/month=06/a.parquet"
    (tmp_path / "from/yellow/year=2023/month=06").mkdir(parents=True)
    (tmp_path / "from" / name).write_bytes(b"made up")
    manifest = spark.createDataFrame([(2023, 6, name, None), (2023, 6, name, 7), (2023, 6, name, None)], "file_year int, file_month int, file_name string, size_bytes long")
    assert [r.status for r in landing.fetch(manifest, str(tmp_path / "from"), str(tmp_path / "to")).collect()] == ["copied"]


def test_spark_names_of_object_stores():
    assert landing.arrow_uri("s3a://bucket/key") == "s3://bucket/key"
    assert landing.arrow_uri("file:/a/b") == landing.arrow_uri("file:///a/b") == "file:///a/b"
    assert landing.arrow_uri("/a/s3a://b") == "/a/s3a://b"


def test_every_schema_of_a_folder_counts(spark, landed_folder):
    found = landing.file_schemas(spark, [f"{landed_folder}/landing/yellow_tripdata/year=*/month=*/*.parquet"])
    assert len(found) == 5
    assert sum("unknown_fee" in s.names for s in found) == 1


def test_load_names_every_missing_column(spark, landed_folder):
    with pytest.raises(MissingColumnsError) as err:
        landing.read_landing(spark, f"{landed_folder}/landing/yellow_tripdata", TRIP_SCHEMA, required=["vendorid", "airport_fee", "trip_distance"])
    assert sum("trip_distance" in m for m in err.value.missing) == 5
    assert [m for m in err.value.missing if "airport_fee" in m and "month=03" in m] and "vendorid" not in str(err.value).lower().split("(")[0]


def test_fetch_command_lands_each_month_once(spark, tmp_path):
    (tmp_path / "from").mkdir()
    for month in ("2022-12", "2023-01", "2023-02"):
        (tmp_path / f"from/yellow_tripdata_{month}.parquet").write_bytes(month.encode())  # made up, never read as Parquet
    manifest = landing.monthly_manifest(spark, "yellow_tripdata", "2022-12", "2023-01")
    for status in ("copied", "skipped"):
        rows = landing.run_fetch(manifest, str(tmp_path / "from"), str(tmp_path / "to"), unsized=True).collect()
        assert sorted((r.file_year, r.file_month, r.status) for r in rows) == [(2022, 12, status), (2023, 1, status)]
    landed = tmp_path / "to/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet"
    assert landed.read_bytes() == b"2023-01"
