"""Layer jobs: stored tables against SQL statements of the same rows, reruns, reloads and layouts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.plans import layers, trips
from tierlake.plans.trips import BRONZE_YELLOW_SQL, CONFORMED_REDELIVERY_SQL, SILVER_SQL

BRONZE_DATA = trips.BRONZE_COLUMNS[:-1]


def test_bronze_ingest_keeps_every_row(spark, medium):
    stored = layers.bronze_ingest(spark, medium)
    assert stored.columns == trips.BRONZE_COLUMNS
    assert dict(stored.dtypes)["_ingestion_timestamp"] == "timestamp"
    assert stored.select("_ingestion_timestamp").distinct().count() == 1
    assert_same_rows(rows_of(stored.select(*BRONZE_DATA)), duck_rows(BRONZE_YELLOW_SQL, medium))


def test_write_by_source_period_partitions(spark, small):
    stored = layers.write_by_source_period(spark, small)
    assert stored.where(F.col("_ingestion_timestamp") != F.lit("2024-01-01 00:00:00").cast("timestamp")).count() == 0
    assert_same_rows(rows_of(stored.select(*BRONZE_DATA)), duck_rows(BRONZE_YELLOW_SQL, small))
    files = stored.inputFiles()
    assert all("/year=" in f and "/month=" in f for f in files)


def test_silver_build_matches_sql(spark, medium):
    stored = layers.silver_build(spark, medium)
    assert stored.columns == trips.SILVER_COLUMNS
    assert_same_rows(rows_of(stored), duck_rows(SILVER_SQL, medium))


def test_event_period_write_prunes_partitions(spark, small):
    stored = layers.write_by_event_period(spark, small)
    assert_same_rows(rows_of(stored), duck_rows(SILVER_SQL, small))
    may = stored.where((F.col("pickup_year") == 2023) & (F.col("pickup_month") == 5))
    files = may.inputFiles()
    assert files and all("pickup_month=5" in f for f in files)
    plan = may._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_refresh_rerun_gives_same_silver(spark, small):
    from tierlake.sources import tables

    ns = tables.fresh_namespace(spark, "rerun")
    landed = trips.landed_yellow(spark, small)
    first = rows_of(layers.refresh(landed, f"{ns}.bronze", f"{ns}.silver"))
    second = rows_of(layers.refresh(landed, f"{ns}.bronze", f"{ns}.silver"))
    assert_same_rows(first, second)
    assert_same_rows(first, duck_rows(SILVER_SQL, small))


def test_schema_replacing_overwrite(spark, small):
    stored = layers.schema_replacing_overwrite(spark, small)
    assert sorted(stored.columns) == sorted(trips.SILVER_COLUMNS)
    assert_same_rows(rows_of(stored.select(*trips.SILVER_COLUMNS)), duck_rows(SILVER_SQL, small))


def test_reload_one_month(spark, small):
    stored = layers.reload_one_month(spark, small)
    expected = duck_rows(
        f"SELECT * FROM ({BRONZE_YELLOW_SQL}) b WHERE month <> 3 UNION ALL SELECT * FROM ({CONFORMED_REDELIVERY_SQL}) r",
        small,
    )
    assert_same_rows(rows_of(stored.select(*BRONZE_DATA)), expected)
    times = stored.groupBy((F.col("month") == 3).alias("m3")).agg(F.countDistinct("_ingestion_timestamp").alias("n"))
    assert {r.m3: r.n for r in times.collect()} == {True: 1, False: 1}


def test_upsert_corrections(spark, small):
    stored = layers.upsert_corrections(spark, small)
    corrected = (
        f"(SELECT * FROM ({BRONZE_YELLOW_SQL}) b WHERE month <> 3 "
        f"UNION ALL SELECT * FROM ({CONFORMED_REDELIVERY_SQL}) r)"
    )
    expected_sql = SILVER_SQL.replace("FROM yellow_trips", f"FROM {corrected} yellow_trips")
    assert_same_rows(rows_of(stored), duck_rows(expected_sql, small))


def test_compaction_keeps_rows_and_reduces_files(spark, small):
    from tierlake.sources import tables

    ns = tables.fresh_namespace(spark, "compact")
    table = f"{ns}.silver"
    silver = trips.silver_yellow(spark, small).select(*trips.SILVER_COLUMNS)
    layers.write_scattered(silver, table, trips.SILVER_PARTITIONS, 4)
    before = spark.table(table).inputFiles()
    expected = rows_of(spark.table(table).select(*trips.SILVER_COLUMNS))
    layers.compact(spark, table, trips.SILVER_PARTITIONS, "tpep_pickup_datetime")
    spark.catalog.refreshTable(table)
    after = spark.table(table).inputFiles()
    assert len(after) < len(before)
    assert_same_rows(rows_of(spark.table(table).select(*trips.SILVER_COLUMNS)), expected)
    for path in after:
        times = [r[0] for r in spark.read.parquet(path).select("tpep_pickup_datetime").collect()]
        assert times == sorted(times), os.path.basename(path)


def test_layout_report_shows_compaction(spark, small):
    rows = layers.silver_layout_report(spark, small).collect()
    loaded = {(r.pickup_year, r.pickup_month): r for r in rows if r.stage == "loaded"}
    compacted = {(r.pickup_year, r.pickup_month): r for r in rows if r.stage == "compacted"}
    assert loaded.keys() == compacted.keys() and loaded
    assert all(compacted[k].files <= loaded[k].files for k in loaded)
    assert sum(r.files for r in compacted.values()) < sum(r.files for r in loaded.values())


def test_corrections_leave_untouched_partitions_alone(spark, small):
    from tierlake.sources import tables

    table = f"{tables.fresh_namespace(spark, 'upsert_test')}.silver"
    original = trips.bronze_yellow(spark, small, stamp=False)
    layers.build_silver(original, table)

    def files_by_month():
        out = {}
        for path in spark.table(table).inputFiles():
            month = int(path.split("pickup_month=")[1].split("/")[0])
            out.setdefault(month, set()).add(path)
        return out

    before = files_by_month()
    redelivery = trips.bronze_rows(trips.read(spark, small, "yellow_redelivery"), stamp=False)
    old_march = original.where(F.col("month") == 3)
    corrected = original.where(F.col("month") != 3).unionByName(redelivery)
    touched = {
        t["pickup_month"]
        for t in layers.touched_months(trips.curate(old_march).unionByName(trips.curate(redelivery)))
    }
    layers.apply_corrections(table, corrected, old_march, redelivery)
    spark.catalog.refreshTable(table)
    after = files_by_month()
    assert touched and set(before) - touched
    for month in before:
        if month in touched:
            assert after.get(month) != before[month]
        else:
            assert after.get(month) == before[month]


def test_reload_rewrites_only_the_reissued_delivery(spark, small):
    from tierlake.sources import tables

    table = f"{tables.fresh_namespace(spark, 'reload_test')}.bronze"
    layers.build_bronze(trips.landed_yellow(spark, small), table)

    def files_by_month():
        out = {}
        for path in spark.table(table).inputFiles():
            month = int(path.split("/month=")[1].split("/")[0])
            out.setdefault(month, set()).add(path)
        return out

    before = files_by_month()
    layers.reload_delivery(table, trips.read(spark, small, "yellow_redelivery"))
    spark.catalog.refreshTable(table)
    after = files_by_month()
    assert after[3] != before[3]
    assert all(after[m] == before[m] for m in before if m != 3)
