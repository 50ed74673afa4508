"""Lineage, past states and checked loads against the landed rows."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.plans import history, layers, trips
from tierlake.sources import tables

COLUMNS = ", ".join(trips.CURATED_COLUMNS)


def test_lineage_matches_sql(spark, medium):
    found = history.silver_lineage(spark, medium)
    assert_same_rows(rows_of(found), duck_rows(history.SILVER_LINEAGE_SQL, medium))
    trips_found = found.select(*trips.CURATED_COLUMNS).distinct().count()
    assert trips_found == duck_rows(f"SELECT count(*) FROM ({layers.CORRECTED_SILVER_SQL.replace(' WHERE file_month <> 3', '')})", medium)[0][0]


def test_history_gives_back_every_state(spark, small):
    stored = history.silver_history(spark, small)
    for load in range(1, 7):
        rows = f"SELECT {COLUMNS} FROM yellow_trips WHERE file_month <= {load}" + " AND file_month <> 3" * (load == 6)
        rows += f" UNION ALL SELECT {COLUMNS} FROM yellow_redelivery" * (load == 6)
        expected = duck_rows(trips.SILVER_SQL.replace("FROM yellow_trips", f"FROM ({rows}) yellow_trips"), small)
        assert_same_rows(rows_of(history.silver_after(stored, load)), expected)
    assert stored.where("valid_to < valid_from").count() == 0


def test_runs_that_touch_are_one(spark, small):
    trip = trips.bronze_yellow(spark, small, stamp=False).where("month = 1 AND year(tpep_pickup_datetime) = 2023 AND tpep_dropoff_datetime >= tpep_pickup_datetime").limit(1)
    spans = [(1, 2), (3, 3), (2, 2), (5, 6), (8, None), (9, 9), (1, 2)]
    copies = trip.crossJoin(spark.createDataFrame(spans, "valid_from int, valid_to int"))
    found = history.silver_runs(copies).select("valid_from", "valid_to")
    assert sorted(rows_of(found)) == [(1, 3), (5, 6), (8, None)]


def test_a_broken_delivery_is_held(spark, small, caplog):
    namespace = tables.fresh_namespace(spark, "checked_test")
    broken = F.when(F.col("file_month") == 3, F.col("tpep_pickup_datetime") - F.expr("INTERVAL 20 YEARS")).otherwise(F.col("tpep_pickup_datetime"))
    landed = trips.landed_yellow(spark, small).withColumn("tpep_pickup_datetime", broken)
    with caplog.at_level(logging.WARNING, "tierlake.plans.history"):
        audit = history.load_all_checked(landed, namespace).orderBy("file_month").collect()
    assert [r.status for r in audit] == ["published", "published", "held", "published", "published"]
    assert [r.getMessage().split(" held")[0] for r in caplog.records if "held" in r.getMessage()] == ["delivery 2023-03"]
    for r in audit:
        shown = f"(SELECT {COLUMNS} FROM yellow_trips WHERE file_month <= {r.file_month} AND file_month <> 3) yellow_trips"
        assert r.silver_rows == duck_rows(f"SELECT count(*) FROM ({trips.SILVER_SQL.replace('FROM yellow_trips', f'FROM {shown}')})", small)[0][0]
    assert spark.table(f"{namespace}.bronze_trips").count() == landed.count()
