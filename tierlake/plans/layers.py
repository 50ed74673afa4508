"""Layer jobs: build, reload, correct and compact the bronze and silver tables.

Library functions take DataFrames and table names; the query functions at
the end of each section take a session and the folder of input tables and
write into a fresh schema, returning the stored table read back.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.operators import quality, reports, schema
from tierlake.plans import trips
from tierlake.plans.trips import (
    BRONZE_COLUMNS,
    BRONZE_PARTITIONS,
    SILVER_COLUMNS,
    SILVER_PARTITIONS,
)
from tierlake.session import cut_lineage
from tierlake.sources import landing, tables

log = logging.getLogger(__name__)

# Load time used where a job must give reproducible bronze rows.
FIXED_LOAD_TIME = "2024-01-01 00:00:00"


# ------------------------------------------------------------ audits


@dataclass
class CleanAudit:
    """Rows before and after cleaning, observed while the rows are written."""

    before: Observation
    after: Observation

    def summary(self) -> dict:
        """Counts and percent removed; call after an action on the cleaned rows."""
        b = int(self.before.get.get("rows", 0))
        a = int(self.after.get.get("rows", 0))
        pct = 100.0 * (b - a) / b if b else 0.0
        return {"rows_before": b, "rows_after": a, "removed_percent": pct}


def observed_clean(curated: DataFrame) -> tuple[DataFrame, CleanAudit]:
    """Clean curated rows while counting the rows before and after.

    The counts ride along with the job that consumes the result (a write, for
    instance), so the audit costs no extra pass over the data.
    """
    before, after = Observation("rows_before"), Observation("rows_after")
    counted = curated.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = trips.clean(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    return cleaned, CleanAudit(before, after)


# ------------------------------------------------------------ bronze


def ensure_input(df: DataFrame, what: str = "landed files") -> DataFrame:
    """Fail when ``df`` is backed by no file at all."""
    if not df.inputFiles():
        raise FileNotFoundError(f"no {what} found")
    return df


def build_bronze(landed: DataFrame, table: str, loaded_at: str | None = None) -> DataFrame:
    """Conform landed rows, stamp them and replace the bronze table.

    ``landed`` carries ``file_year``, ``file_month`` and ``source_file``. The
    table is partitioned by the file's delivery period. The number of rows
    read is observed during the write and logged.
    """
    rows = Observation("bronze_rows")
    bronze = trips.bronze_rows(landed, loaded_at=loaded_at).observe(rows, F.count(F.lit(1)).alias("rows"))
    stored = tables.publish(bronze.select(*BRONZE_COLUMNS), table, partition_by=BRONZE_PARTITIONS)
    log.info("bronze %s: %s rows ingested", table, rows.get.get("rows"))
    return stored


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed yellow row into a fresh bronze table and return it; files may differ in schema."""
    landed = trips.landed_yellow_drifted(spark, root)
    ns = tables.fresh_namespace(spark, "bronze")
    return build_bronze(landed, f"{ns}.yellow_trips")


def build_restorable_bronze(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Load files of any schemas into a bronze table that also keeps what conforming loses.

    The table has the bronze columns without a load time, and those that
    :func:`tierlake.operators.schema.restore` reads.
    """
    landed = landing.read_drifted(spark, paths, trips.TRIP_SCHEMA, keep=trips.LANDED_LINEAGE, rescue=True)
    # A source schema is a text of about 2 KB, so rows are sorted for the write with its number in its place.
    texts = F.array(*(F.lit(s.json()) for s in landing.file_schemas(spark, paths)))
    numbered = landed.withColumnsRenamed(LINEAGE_NAMES).withColumn(schema.SOURCE_SCHEMA, F.array_position(texts, F.col(schema.SOURCE_SCHEMA)))
    ordered = numbered.sortWithinPartitions(*BRONZE_PARTITIONS)
    named = ordered.withColumn(schema.SOURCE_SCHEMA, F.get(texts, F.col(schema.SOURCE_SCHEMA) - 1))
    return tables.publish(named, table, partition_by=BRONZE_PARTITIONS, balance_files=False)


LINEAGE_NAMES = {"file_year": "year", "file_month": "month", "source_file": "_source_file"}


def restore_landed(bronze: DataFrame, source: StructType) -> DataFrame:
    """The landed rows of one source schema, with its columns, types and values, from restorable bronze alone."""
    named = bronze.withColumnsRenamed({new: old for old, new in LINEAGE_NAMES.items()})
    return schema.restore(named, source, trips.TRIP_SCHEMA, keep=trips.LANDED_LINEAGE)


def restore_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the original and the re-issued deliveries in one bronze table, then give back the re-issue as it was delivered."""
    table = f"{tables.fresh_namespace(spark, 'restorable')}.yellow_trips"
    build_restorable_bronze(spark, [trips.table_path(root, name) for name in ("yellow_trips", "yellow_redelivery")], table)
    bronze = spark.table(table)
    reissued = next(s for s in schema.source_schemas(bronze) if "cbd_congestion_fee" in s.names)
    return restore_landed(bronze, reissued)


RESTORE_LANDED_ROWS_SQL = "SELECT * FROM yellow_redelivery"


def write_by_source_period(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with a fixed load time, stored partitioned by delivery period."""
    landed = ensure_input(trips.landed_yellow(spark, root))
    ns = tables.fresh_namespace(spark, "bronze")
    return build_bronze(landed, f"{ns}.yellow_trips", loaded_at=FIXED_LOAD_TIME)


# ------------------------------------------------------------ silver


def build_silver(bronze: DataFrame, table: str, balance_files: bool = True) -> DataFrame:
    """Curate, clean and calendar bronze rows and replace the silver table.

    Fails before any job if a required column is missing. Rows before and
    after cleaning are observed during the write and logged.
    """
    curated = trips.curate(bronze)
    cleaned, audit = observed_clean(curated)
    silver = trips.with_calendar(cleaned).select(*SILVER_COLUMNS)
    stored = tables.publish(silver, table, partition_by=SILVER_PARTITIONS, balance_files=balance_files)
    log.info("silver %s: %s", table, audit.summary())
    return stored


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Build a fresh silver table from the yellow bronze rows and return it."""
    ns = tables.fresh_namespace(spark, "silver")
    return build_silver(trips.bronze_yellow(spark, root), f"{ns}.yellow_trips")


def write_by_event_period(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows stored partitioned by pickup year and month, read back."""
    ns = tables.fresh_namespace(spark, "silver")
    table = f"{ns}.yellow_trips"
    tables.publish(trips.silver_yellow(spark, root).select(*SILVER_COLUMNS), table, partition_by=SILVER_PARTITIONS)
    return tables.read_table(spark, table, SILVER_COLUMNS)


def refresh(landed: DataFrame, bronze_table: str, silver_table: str) -> DataFrame:
    """The whole load: bronze from landed rows, then silver from stored bronze."""
    build_bronze(ensure_input(landed), bronze_table)
    stored_bronze = tables.read_table(landed.sparkSession, bronze_table)
    return build_silver(stored_bronze, silver_table)


def lakehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the load end to end into a fresh schema; returns the stored silver rows. Files may differ in schema."""
    ns = tables.fresh_namespace(spark, "lakehouse")
    return refresh(trips.landed_yellow_drifted(spark, root), f"{ns}.bronze_trips", f"{ns}.silver_trips")


def schema_replacing_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite a bronze table with silver rows; the stored schema follows."""
    ns = tables.fresh_namespace(spark, "replace")
    table = f"{ns}.trips"
    build_bronze(trips.landed_yellow(spark, root), table, loaded_at=FIXED_LOAD_TIME)
    tables.publish(trips.silver_yellow(spark, root).select(*SILVER_COLUMNS), table, partition_by=SILVER_PARTITIONS)
    stored = tables.read_table(spark, table)
    if sorted(stored.columns) != sorted(SILVER_COLUMNS):
        raise RuntimeError(f"stored schema was not replaced: {stored.columns}")
    return stored.select(*SILVER_COLUMNS)


# ------------------------------------------------------------ reloads


def reload_delivery(bronze_table: str, redelivered: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """Replace the bronze partitions of a re-issued delivery, and only those.

    ``redelivered`` holds landed rows of the re-issue (any column case,
    order, types or extras). Other delivery partitions keep their files and
    load time.
    """
    rows = trips.bronze_rows(redelivered, loaded_at=loaded_at)
    return tables.replace_partitions(rows.select(*BRONZE_COLUMNS), bronze_table)


def reload_one_month(spark: SparkSession, root: str) -> DataFrame:
    """Replace the March 2023 bronze delivery with the publisher's re-issue."""
    ns = tables.fresh_namespace(spark, "bronze")
    table = f"{ns}.yellow_trips"
    build_bronze(trips.landed_yellow(spark, root), table)
    redelivery = trips.read(spark, root, "yellow_redelivery")
    reload_delivery(table, redelivery)
    return tables.read_table(spark, table, BRONZE_COLUMNS)


def touched_months(curated: DataFrame) -> list[dict]:
    """Pickup (year, month) partitions that curated rows passing the rules fall in.

    The list has one entry per month, so collecting it is bounded by the
    calendar, not by the data.
    """
    passing = quality.apply_rules(curated, trips.rules())
    months = trips.with_calendar(passing).select(*SILVER_PARTITIONS).distinct().collect()
    return [{"pickup_year": r.pickup_year, "pickup_month": r.pickup_month} for r in months]


def apply_corrections(
    silver_table: str,
    bronze: DataFrame,
    replaced: DataFrame,
    replacement: DataFrame,
) -> DataFrame:
    """Rewrite the silver partitions touched by a corrected delivery.

    ``bronze`` is the full bronze input after the correction, ``replaced``
    the old bronze rows of the corrected delivery and ``replacement`` its
    new rows. Every pickup month that an old or new row falls in is rebuilt
    from the corrected input with the usual curation, so repeats are still
    removed across deliveries; partitions no such row touches keep their
    files. A touched month left without rows is dropped.
    """
    touched = touched_months(trips.curate(replaced).unionByName(trips.curate(replacement)))
    return rebuild_months(silver_table, bronze, touched)


def rebuild_months(silver_table: str, bronze: DataFrame, touched: list[dict]) -> DataFrame:
    """Rebuild the silver partitions in ``touched`` from bronze rows, and no others."""
    if not touched:
        return tables.read_table(bronze.sparkSession, silver_table)
    silver = trips.silver_rows(bronze)
    # Months are also stated as pickup times, so that the scan skips all others.
    months = [reports.month_is(t["pickup_year"], t["pickup_month"], ts="tpep_pickup_datetime") for t in touched]
    rebuilt = silver.where(reduce(or_, months)).select(*SILVER_COLUMNS)
    return tables.replace_partitions(rebuilt, silver_table, drop_if_empty=touched)


def upsert_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Apply the corrected March re-issue to a silver table built from the originals."""
    ns = tables.fresh_namespace(spark, "silver")
    table = f"{ns}.yellow_trips"
    original = trips.bronze_yellow(spark, root, stamp=False)
    build_silver(original, table)
    redelivery = trips.bronze_rows(trips.read(spark, root, "yellow_redelivery"), stamp=False)
    corrected = original.where(F.col("month") != 3).unionByName(redelivery)
    old = original.where(F.col("month") == 3)
    apply_corrections(table, corrected, old, redelivery)
    return tables.read_table(spark, table, SILVER_COLUMNS)


# Silver rows of the corrected input: the original deliveries except March,
# plus the re-issued March files, through the usual curation.
CORRECTED_SILVER_SQL = trips.SILVER_SQL.replace(
    "FROM yellow_trips",
    "FROM (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount,"
    " trip_distance, PULocationID, DOLocationID, payment_type FROM yellow_trips WHERE file_month <> 3"
    " UNION ALL SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount,"
    " trip_distance, PULocationID, DOLocationID, payment_type FROM yellow_redelivery) yellow_trips",
)


# ------------------------------------------------------------ one month's delivery


def load_month(
    spark: SparkSession, source: str, landing_root: str, fleet: str, year: int, month: int, bronze_table: str, silver_table: str
) -> DataFrame:
    """Fetch a month's files, load them into bronze and bring silver up to date.

    ``source`` and ``landing_root`` hold the fleet's folder ``fleet``, with
    ``year=YYYY/month=MM`` inside. Files already landed are not copied again. Only
    the month's bronze partition is replaced, and only the pickup months that its old
    or new rows belong to are rebuilt in silver. Returns the silver rows of each
    pickup month before and after; a month that lost them all has none after. Raises an error if the month has no file or a
    copy fails.
    """
    announced = landing.discover(spark, f"{source}/{fleet}").where((F.col("file_year") == year) & (F.col("file_month") == month))
    if announced.isEmpty():
        raise landing.NoLandedFilesError(f"{source}/{fleet} has no file for {year}-{month:02d}")
    landing.run_fetch(announced.withColumn("file_name", F.concat(F.lit(f"{fleet}/"), "file_name")), source, landing_root)
    folder = f"{landing_root}/{fleet}"
    landed = landing.read_landing(
        spark, folder, trips.TRIP_SCHEMA, trips.REQUIRED_COLUMNS, files=[f"{folder}/year={year}/month={month:02d}/*.parquet"]
    )
    replaced = tables.read_table(spark, bronze_table).where((F.col("year") == year) & (F.col("month") == month))
    touched = touched_months(trips.curate(replaced).unionByName(trips.curate(trips.bronze_rows(landed))))
    rows_of = lambda name: tables.read_table(spark, silver_table).groupBy(*SILVER_PARTITIONS).agg(F.count("*").alias(name))
    before = cut_lineage(rows_of("trips_before"))
    reload_delivery(bronze_table, landed)
    rebuild_months(silver_table, tables.read_table(spark, bronze_table), touched)
    found = rows_of("trips_after").join(before, list(SILVER_PARTITIONS), "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return found.select(*SILVER_PARTITIONS, count("trips_before"), count("trips_after"))


# ------------------------------------------------------------ compaction


def compact(
    spark: SparkSession, table: str, partition_by: tuple[str, ...], sort_by: str, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Rewrite ``table`` into fewer, larger files clustered by ``sort_by``.

    The rows are first checkpointed to the shared folder, so the overwrite
    never reads the files it replaces. They are then range-partitioned on
    (partition columns, ``sort_by``) into about ``rows / rows_per_file``
    tasks and sorted within each, so every file holds one contiguous stretch
    of time of one table partition. A row hash breaks ties in the range
    keys, so even one pickup time shared by a large share of the rows is
    split over several tasks.
    """
    current = tables.read_table(spark, table)
    columns = current.columns
    frozen = cut_lineage(current)
    n_rows = frozen.count()
    n_files = max(1, math.ceil(n_rows / rows_per_file))
    keys = [*partition_by, sort_by]
    # A hash of the whole row as the last range key lets many rows with one
    # pickup time spread over several files instead of one task.
    spread = F.xxhash64(*[F.col(c) for c in columns]).alias("_spread")
    laid_out = (
        frozen.withColumn("_spread", spread)
        .repartitionByRange(n_files, *keys, "_spread")
        .sortWithinPartitions(*keys, "_spread")
        .drop("_spread")
    )
    return tables.publish(laid_out.select(*columns), table, partition_by=partition_by, balance_files=False)


def write_scattered(df: DataFrame, table: str, partition_by: tuple[str, ...], writers: int) -> DataFrame:
    """Write ``df`` the way an uncoordinated parallel load does: ``writers``
    tasks, each writing its own file into every partition it has rows for."""
    return tables.publish(df.repartition(writers), table, partition_by=partition_by, balance_files=False)


def compact_silver(spark: SparkSession, root: str) -> DataFrame:
    """Load silver with many parallel writers, compact it, and return the rows read back."""
    ns = tables.fresh_namespace(spark, "silver")
    table = f"{ns}.yellow_trips"
    silver = trips.silver_yellow(spark, root).select(*SILVER_COLUMNS)
    write_scattered(silver, table, SILVER_PARTITIONS, spark.sparkContext.defaultParallelism)
    compact(spark, table, SILVER_PARTITIONS, "tpep_pickup_datetime")
    return tables.read_table(spark, table, SILVER_COLUMNS)



# ------------------------------------------------------------ consumers

# The monthly average as a consumer writes it against the published table;
# the table name is bound as a parameter.
MONTHLY_AVERAGE_OVER_TABLE = """
SELECT pickup_year, pickup_month, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM IDENTIFIER(:silver_table)
GROUP BY pickup_year, pickup_month
ORDER BY pickup_year, pickup_month
"""


def sql_over_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver, then run the monthly average as SQL over the stored table."""
    ns = tables.fresh_namespace(spark, "consumer")
    table = f"{ns}.yellow_trips"
    build_silver(trips.bronze_yellow(spark, root, stamp=False), table)
    return tables.query(spark, MONTHLY_AVERAGE_OVER_TABLE, silver_table=table)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver, then read it back by name for the months of 2023.

    The filter on the partition columns is answered from the folder names,
    so only matching partitions are listed and read.
    """
    ns = tables.fresh_namespace(spark, "consumer")
    table = f"{ns}.yellow_trips"
    build_silver(trips.bronze_yellow(spark, root, stamp=False), table)
    return tables.read_table(spark, table, SILVER_COLUMNS).where(F.col("pickup_year") == 2023)


# ------------------------------------------------------------ layout


def partition_layout(spark: SparkSession, table: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Files and bytes per table partition, from a listing (no file is read).

    Partition values are parsed from the ``name=value`` folders of each file
    path; one row per partition with its file count, total, smallest and
    largest file size.
    """
    files = tables.table_partition_files(spark, table)
    parts = {c: F.regexp_extract("path", f"/{c}=([^/]+)/", 1).cast("int") for c in partition_by}
    return files.withColumns(parts).groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.min("length").alias("smallest_file"),
        F.max("length").alias("largest_file"),
    )


def silver_layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per silver partition after a parallel load and after compaction."""
    ns = tables.fresh_namespace(spark, "silver")
    table = f"{ns}.yellow_trips"
    silver = trips.silver_yellow(spark, root).select(*SILVER_COLUMNS)
    write_scattered(silver, table, SILVER_PARTITIONS, spark.sparkContext.defaultParallelism)
    before = cut_lineage(partition_layout(spark, table, SILVER_PARTITIONS)).withColumn("stage", F.lit("loaded"))
    compact(spark, table, SILVER_PARTITIONS, "tpep_pickup_datetime")
    spark.catalog.refreshTable(table)
    after = partition_layout(spark, table, SILVER_PARTITIONS).withColumn("stage", F.lit("compacted"))
    cols = ["stage", *SILVER_PARTITIONS, "files", "bytes", "smallest_file", "largest_file"]
    return before.select(*cols).unionByName(after.select(*cols)).orderBy("stage", *SILVER_PARTITIONS)
