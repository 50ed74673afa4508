"""Months that lose all their trips, and loads from files of different schemas."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of
from tierlake.plans import layers, trips
from tierlake.sources import tables

LANDED = "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, total_amount double, file_year int, file_month int, source_file string"


def landed(spark, *months, delivery=5):
    """One made-up trip for each pickup month, all in one delivery."""
    start = lambda m: dt.datetime(2023, m, 10, 9)
    rows = [(1, start(m), start(m) + dt.timedelta(minutes=8), 1.0, 12.5, 2023, delivery, "f.parquet") for m in months]
    return spark.createDataFrame(rows, LANDED)


def months_of(spark, table):
    return sorted(r.pickup_month for r in spark.table(table).select("pickup_month").distinct().collect())


@pytest.fixture
def namespace(spark):
    return tables.fresh_namespace(spark, "emptied")


def test_replace_partitions_drops_what_it_empties(spark, namespace):
    table = f"{namespace}.t"
    rows = lambda *values: spark.createDataFrame(list(values), "x int, p int, q string")
    tables.publish(rows((1, 1, "a"), (2, 2, "a"), (3, 3, "b")), table, partition_by=["p", "q"])
    wanted = [{"p": 1, "q": "a"}, {"p": 2, "q": "a"}, {"p": 9, "q": "a"}]
    stored = tables.replace_partitions(rows((5, 2, "a")), table, drop_if_empty=wanted)
    assert sorted(rows_of(stored)) == [(3, 3, "b"), (5, 2, "a")]
    assert rows_of(tables.replace_partitions(rows().limit(0), table, drop_if_empty=[{"p": 2, "q": "a"}])) == [(3, 3, "b")]


def test_corrections_can_empty_a_month(spark, namespace):
    table = f"{namespace}.silver"
    old, new = (trips.bronze_rows(landed(spark, *m), stamp=False) for m in ((4, 5), (4,)))
    layers.build_silver(old, table)
    layers.apply_corrections(table, new, old, new)
    assert months_of(spark, table) == [4]


def test_loaded_month_can_lose_its_trips(spark, namespace, tmp_path):
    bronze, silver = f"{namespace}.bronze", f"{namespace}.silver"
    tables.publish(trips.bronze_rows(landed(spark, 4, 5)).select(*trips.BRONZE_COLUMNS), bronze, partition_by=trips.BRONZE_PARTITIONS)
    layers.build_silver(spark.table(bronze), silver)
    reissued = landed(spark, 4, 4).drop(*trips.LANDED_LINEAGE)
    reissued.coalesce(1).write.parquet(f"{tmp_path}/publisher/yellow/year=2023/month=05")
    report = layers.load_month(spark, f"{tmp_path}/publisher", f"{tmp_path}/landing", "yellow", 2023, 5, bronze, silver)
    assert sorted(rows_of(report)) == [(2023, 4, 1, 1), (2023, 5, 1, 0)]
    assert months_of(spark, silver) == [4]


def test_original_and_reissued_files_in_one_folder(spark, tmp_path):
    folder = f"{tmp_path}/yellow_trips.parquet"
    landed(spark, 1, 2).write.parquet(folder)
    drifted = landed(spark, 3).selectExpr("source_file", "file_month", "file_year", "CAST(passenger_count AS bigint) passenger_count", "total_amount", "tpep_dropoff_datetime", "tpep_pickup_datetime", "CAST(vendorid AS bigint) VendorID", "0.5D AS new_fee")
    drifted.write.mode("append").parquet(folder)
    bronze = layers.bronze_ingest(spark, str(tmp_path))
    assert bronze.columns == trips.BRONZE_COLUMNS
    assert sorted(rows_of(bronze.select("vendorid", "passenger_count", "month"))) == [(1, 1.0, 5)] * 3
    assert sorted(r.pickup_month for r in layers.lakehouse_refresh(spark, str(tmp_path)).collect()) == [1, 2, 3]
