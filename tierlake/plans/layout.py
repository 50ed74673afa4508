"""File layouts of stored tables that let readers skip files by either of two columns.

Sorting by one column helps only those who filter by it. Here each table partition is
cut into slices with equally many rows by the first column, and every slice into tiles by
the second. A narrow range of either column then touches about the square root of all
files; their Parquet statistics tell readers which.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans import layers, trips
from tierlake.plans.trips import SILVER_COLUMNS, SILVER_PARTITIONS
from tierlake.session import cut_lineage
from tierlake.sources import tables

ROWS_PER_FILE = 2_000_000
# Partitions from this size on are tiled, into at least this many slices of as many tiles.
TILED_ROWS, LEAST_SLICES = 500, 4
STEPS = 1024


def _cuts(value: str) -> Column:
    """Values that part the rows in ``STEPS`` groups of about equal size."""
    return F.percentile_approx(value, [i / STEPS for i in range(1, STEPS)], 20 * STEPS)


def _above(cuts: str, value: str) -> Column:
    """How many of the cuts lie below a row's value."""
    return F.size(F.filter(cuts, lambda cut: cut < F.col(value)))


def tile(df: DataFrame, partition_by: Sequence[str], first: Column, second: Column, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``df`` with one Spark partition for each file to write, tiled by two numbers.

    ``df`` is read three times, so it should be stored. The columns in ``partition_by``
    aren't NULL; a NULL number is the smallest. A hash of the row parts equal numbers, so
    a hot value is spread over several files like any other.
    """
    # What reaches the driver or every task is a few numbers for each file.
    hashed = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) / (1 << 20)
    number = lambda value: F.coalesce(value.cast("double"), F.lit(-1.0)) + hashed
    rows = df.withColumns({"_first": number(first), "_second": number(second)})
    found, base = [], 0
    for row in rows.groupBy(*partition_by).agg(F.count("*").alias("_n"), _cuts("_first").alias("_cuts")).collect():
        slices = max(LEAST_SLICES, math.ceil(math.sqrt(row["_n"] / rows_per_file))) if row["_n"] >= TILED_ROWS else 1
        cuts = [float(row["_cuts"][i * STEPS // slices - 1]) for i in range(1, slices)]
        found.append((*(row[c] for c in partition_by), base, slices, cuts))
        base += slices * slices
    keys = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in partition_by)
    grid = df.sparkSession.createDataFrame(found, keys + ", _base int, _slices int, _first_cuts array<double>")
    sliced = rows.join(F.broadcast(grid), list(partition_by)).withColumn("_slice", F.col("_base") + F.col("_slices") * _above("_first_cuts", "_first"))
    every = F.sequence(F.lit(1), F.lit(STEPS - 1))
    own = F.filter(F.arrays_zip(F.col("_cuts").alias("cut"), every.alias("i")), lambda c: F.floor(c["i"] * F.col("_slices") / STEPS) > F.floor((c["i"] - 1) * F.col("_slices") / STEPS))
    tiles = sliced.groupBy("_slice", "_slices").agg(_cuts("_second").alias("_cuts")).select("_slice", own["cut"].alias("_second_cuts"))
    placed = sliced.join(F.broadcast(tiles), "_slice").withColumn("_file", F.col("_slice") + _above("_second_cuts", "_second"))
    return placed.repartitionById(max(1, base), "_file").sortWithinPartitions("_second").select(*df.columns)


def tile_silver(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite a stored silver table, tiled by pickup zone and time, without changing its rows."""
    stored = cut_lineage(tables.read_table(spark, table, SILVER_COLUMNS))
    seconds = F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp")) / 1_000_000
    tiled = tile(stored, SILVER_PARTITIONS, F.col("PULocationID"), seconds, rows_per_file)
    return tables.publish(tiled, table, partition_by=SILVER_PARTITIONS, balance_files=False)


def file_ranges(silver: DataFrame) -> DataFrame:
    """Per file of a stored silver table: its rows, and the ranges of pickup zones and times in it."""
    return silver.groupBy(*SILVER_PARTITIONS, F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.min("PULocationID").alias("min_location_id"),
        F.max("PULocationID").alias("max_location_id"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def silver_zone_time_layout(spark: SparkSession, root: str) -> DataFrame:
    """Build silver, tile it by zone and time, and report what each of its files covers."""
    table = f"{tables.fresh_namespace(spark, 'tiled')}.yellow_trips"
    layers.build_silver(trips.bronze_yellow(spark, root, stamp=False), table)
    tile_silver(spark, table)
    return file_ranges(spark.table(table))
