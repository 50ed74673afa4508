"""Tiled files: same rows, and filters by zone or by date leave most files out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.plans import layers, layout, trips
from tierlake.sources import tables


@pytest.mark.parametrize("rows_per_file", [layout.ROWS_PER_FILE, 150])
def test_tiles_keep_rows_and_skip_files(spark, medium, rows_per_file):
    table = f"{tables.fresh_namespace(spark, 'tiles')}.silver"
    layers.build_silver(trips.bronze_yellow(spark, medium, stamp=False), table)
    layout.tile_silver(spark, table, rows_per_file)
    stored = spark.table(table).select(*trips.SILVER_COLUMNS)
    assert_same_rows(rows_of(stored), duck_rows(trips.SILVER_SQL, medium))
    files, rows = layout.file_ranges(spark.table(table)).toPandas(), stored.toPandas()
    assert files.row_count.sum() == len(rows)
    for month, own in files.groupby("pickup_month"):
        here = rows[rows.pickup_month == month]
        assert len(own) >= (16 if rows_per_file > 1000 else 25) and own.row_count.max() <= len(here) / 8
        zones, days = here.PULocationID.value_counts(), here.tpep_pickup_datetime.dt.normalize().value_counts()
        for zone in zones[zones <= len(here) / 5].index:
            assert ((own.min_location_id <= zone) & (own.max_location_id >= zone)).sum() <= len(own) * 5 / 8
        for day in days[days <= len(here) / 5].index:
            assert ((own.first_pickup.dt.normalize() <= day) & (own.last_pickup.dt.normalize() >= day)).sum() <= len(own) * 5 / 8


def test_small_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, 3, None), (2, 1, 1)], "p int, a int, b int")
    tiled = layout.tile(rows, ["p"], F.col("a"), F.col("b"))
    assert sorted(rows_of(tiled), key=str) == sorted(rows_of(rows), key=str) and tiled.rdd.getNumPartitions() == 2
    assert layout.tile(rows.limit(0), ["p"], F.col("a"), F.col("b")).collect() == []
