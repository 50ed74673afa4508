"""Streaming jobs on hand-built landed files: a running query, a stop, new
files and a restart give the same rows as the batch build."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from tierlake.plans import trips
from tierlake.streaming import files

SCHEMA = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID long, DOLocationID long, "
    "payment_type long, total_amount double"
)


def trips_of(month):
    """Made up for the test: a few trips of one month, with a repeat, a reversed
    trip, a NULL time and a trip repeated from the previous month's file."""
    t = dt.datetime(2023, month, 10, 8, 30)
    prev = dt.datetime(2023, month - 1, 28, 23, 50) if month > 1 else t
    return [
        (1, t, t + dt.timedelta(minutes=12), 1.0, 2.5, 132, 48, 1, 19.5),
        (1, t, t + dt.timedelta(minutes=12), 1.0, 2.5, 132, 48, 1, 19.5),
        (2, t, t - dt.timedelta(minutes=3), 2.0, 0.0, 1, 1, 2, -5.0),
        (2, None, t, None, 1.0, 264, 265, 0, 7.25),
        (2, prev, prev + dt.timedelta(minutes=30), 3.0, 4.0, 10, 20, 1, 30.0),
    ]


def land(spark, root, month, stamp):
    stage = f"{root}/_stage{month}"
    spark.createDataFrame(trips_of(month), SCHEMA).coalesce(1).write.parquet(stage)
    part = [p for p in os.listdir(stage) if p.endswith(".parquet")][0]
    folder = f"{root}/landing/yellow_tripdata/year=2023/month={month:02d}"
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/yellow_tripdata_2023-{month:02d}.parquet"
    os.replace(f"{stage}/{part}", target)
    os.utime(target, (stamp, stamp))


def expected_silver(spark, months):
    rows = [r for m in months for r in trips_of(m)]
    landed = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"file_year": F.lit(2023), "file_month": F.lit(1), "source_file": F.lit("x")}
    )
    return rows_of(trips.silver_rows(trips.bronze_rows(landed, stamp=False)).select(*trips.SILVER_COLUMNS))


def test_silver_upkeep_survives_stop_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    now = time.time() - 100
    schema = spark.createDataFrame([], SCHEMA).schema

    def stream():
        return files.landed_stream(spark, f"{root}/landing/yellow_tripdata", schema)

    land(spark, root, 1, now)
    land(spark, root, 2, now + 1)
    running = files.upkeep_silver(stream(), f"{root}/silver", f"{root}/ck", interval="1 second")
    running.processAllAvailable()
    running.stop()
    assert_same_rows(rows_of(spark.read.parquet(f"{root}/silver").select(*trips.SILVER_COLUMNS)), expected_silver(spark, [1, 2]))
    land(spark, root, 3, now + 2)
    files.upkeep_silver(stream(), f"{root}/silver", f"{root}/ck")
    assert_same_rows(rows_of(spark.read.parquet(f"{root}/silver").select(*trips.SILVER_COLUMNS)), expected_silver(spark, [1, 2, 3]))


def test_backfilled_files_load_once_however_old(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    now = time.time() - 100
    schema = spark.createDataFrame([], SCHEMA).schema
    ingest = lambda: files.ingest_bronze(files.landed_stream(spark, f"{root}/landing/yellow_tripdata", schema), f"{root}/bronze", f"{root}/ck")
    land(spark, root, 3, now)
    ingest()
    land(spark, root, 1, now - 90 * 86400)
    land(spark, root, 2, now - 30 * 86400)
    ingest()
    ingest()
    loaded = spark.read.parquet(f"{root}/bronze").groupBy("month").count().collect()
    assert {r["month"]: r["count"] for r in loaded} == {m: len(trips_of(m)) for m in (1, 2, 3)}


def test_watermark_drops_late_trips_but_no_part_of_a_delivery(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    folder = f"{root}/landing/yellow_tripdata/year=2023/month=05"
    # Made up: one delivery in three files, the latest days first, then a trip four months late.
    days = [dt.datetime(2023, 5, 30, 9), dt.datetime(2023, 5, 15, 9), dt.datetime(2023, 5, 2, 9), dt.datetime(2023, 1, 3, 9)]
    os.makedirs(folder)
    for i, day in enumerate(days):
        stage = f"{root}/_stage{i}"
        spark.createDataFrame([(1, day, day, 1.0, 1.0, 1, 1, 1, 5.0)], SCHEMA).coalesce(1).write.parquet(stage)
        part = next(p for p in os.listdir(stage) if p.endswith(".parquet"))
        os.replace(f"{stage}/{part}", f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (time.time() - 100 + i,) * 2)
    stream = files.landed_stream(spark, f"{root}/landing/yellow_tripdata", spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    files.watermarked_hourly_counts(stream, f"{root}/counts", f"{root}/ck")
    counted = files.latest_window_counts(spark, f"{root}/counts").collect()
    assert sorted(r.window_start for r in counted) == sorted(days[:3])


def test_silver_upkeep_keeps_no_state(spark):
    root = tempfile.mkdtemp(prefix="stream-state-")
    rejected = f"{root}/landing/yellow_tripdata/year=2023/month=01"
    os.makedirs(rejected)
    spark.createDataFrame([trips_of(1)[2]], SCHEMA).write.parquet(f"{root}/none")
    shutil.copy(next(f for f in glob.glob(f"{root}/none/*.parquet")), f"{rejected}/none.parquet")
    for month in (None, 1, 2, 4):
        if month == 4:  # the January file once more
            shutil.copytree(f"{root}/landing/yellow_tripdata/year=2023/month=01", f"{root}/landing/yellow_tripdata/year=2023/month=04")
        elif month:
            land(spark, root, month, time.time())
        for run, name in ((files.upkeep_silver, "silver"), (files.monthly_totals, "monthly"), (files.hourly_counts, "hourly")):
            stream = files.landed_stream(spark, f"{root}/landing/yellow_tripdata", files.landed_schema(spark, f"{root}/landing/yellow_tripdata"))
            query = run(stream, f"{root}/{name}", f"{root}/ck-{name}")
            assert all(not p["stateOperators"] for p in map(dict, query.recentProgress))
    silver = expected_silver(spark, [1, 2])
    assert_same_rows(rows_of(spark.read.parquet(f"{root}/silver").select(*trips.SILVER_COLUMNS)), silver)
    assert spark.read.parquet(f"{root}/monthly").selectExpr("sum(trip_count)").head()[0] == len(silver)
    assert spark.read.parquet(f"{root}/hourly").selectExpr("sum(trip_count)").head()[0] == len(silver)
