"""Where silver trips came from, what silver held before, and loads that are checked first."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators import quality
from tierlake.plans import curation, layers, trips
from tierlake.plans.trips import BRONZE_COLUMNS, BRONZE_PARTITIONS, CURATED_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS
from tierlake.sources import landing, tables

log = logging.getLogger(__name__)

# ------------------------------------------------------------ lineage


def trip_sources(landed: DataFrame) -> DataFrame:
    """Every silver trip with each landed file that carries it, and the ``copies`` there.

    Silver drops lineage and keeps one copy of a trip; this leads back to all of them.
    """
    curated = trips.curate(trips.conform_landed(landed, keep=["source_file"]), keep=["source_file"])
    return quality.apply_rules(curated, trips.rules()).groupBy(*CURATED_COLUMNS, "source_file").agg(F.count("*").alias("copies"))


def silver_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The source files of all trips in the original and the re-issued deliveries."""
    paths = [trips.table_path(root, name) for name in ("yellow_trips", "yellow_redelivery")]
    return trip_sources(landing.read_drifted(spark, paths, trips.TRIP_SCHEMA, keep=trips.LANDED_LINEAGE))


_BOTH_SQL = trips.CURATED_SQL.replace("payment_type\n", "payment_type, source_file\n")
SILVER_LINEAGE_SQL = f"""
SELECT *, count(*) AS copies FROM ({_BOTH_SQL} UNION ALL {_BOTH_SQL.replace("yellow_trips", "yellow_redelivery")}) c
WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
  AND tpep_pickup_datetime >= TIMESTAMP '{trips.WINDOW_START}' AND tpep_pickup_datetime < TIMESTAMP '{trips.WINDOW_END}'
GROUP BY ALL
"""


# ------------------------------------------------------------ past states


def silver_runs(bronze: DataFrame) -> DataFrame:
    """Every silver trip with each unbroken run of loads whose silver had it.

    ``bronze`` tells for each row the first and last load that it was part of, as
    ``valid_from`` and ``valid_to`` (NULL: still is). A trip is in silver as long as any
    row gives it, so the spans of its rows are joined where they touch.
    """
    spans = trips.curate(bronze, keep=["valid_from", "valid_to"])
    # Copies of a trip have few different spans, so no trip's rows pile up in the windows.
    spans = quality.apply_rules(spans, trips.rules()).distinct().withColumn("_last", F.coalesce("valid_to", F.lit(2**31 - 1)))
    order = Window.partitionBy(*CURATED_COLUMNS).orderBy("valid_from", "_last")
    reached = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("valid_from") > reached + F.lit(1).cast("long"), F.lit(True)).cast("int")
    runs = spans.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(order))
    found = runs.groupBy(*CURATED_COLUMNS, "_run").agg(F.min("valid_from").alias("valid_from"), F.max("_last").alias("_last"))
    return found.select(*CURATED_COLUMNS, "valid_from", F.when(F.col("_last") < 2**31 - 1, F.col("_last")).alias("valid_to"))


def silver_after(history: DataFrame, load: int) -> DataFrame:
    """The silver rows as they stood after a load, from the stored history alone."""
    valid = (F.col("valid_from") <= load) & (F.col("valid_to").isNull() | (F.col("valid_to") >= load))
    return trips.with_calendar(history.where(valid).select(*CURATED_COLUMNS)).select(*SILVER_COLUMNS)


def silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the deliveries in turn, then the corrected March, and store what silver held after each load."""
    landed = trips.landed_yellow(spark, root)
    periods = sorted(tuple(r) for r in landed.select("file_year", "file_month").distinct().collect())
    number: Column = F.lit(None).cast("int")
    for load, (year, month) in enumerate(periods, 1):
        number = F.when((F.col("year") == year) & (F.col("month") == month), load).otherwise(number)
    replaced = F.when(F.col("month") == 3, len(periods)).cast("int")
    original = trips.bronze_rows(landed, stamp=False).withColumns({"valid_from": number, "valid_to": replaced})
    reissue = trips.bronze_rows(trips.read(spark, root, "yellow_redelivery"), stamp=False)
    reissue = reissue.withColumns({"valid_from": F.lit(len(periods) + 1), "valid_to": F.lit(None).cast("int")})
    return tables.publish(silver_runs(original.unionByName(reissue)), f"{tables.fresh_namespace(spark, 'history')}.silver_history")


# ------------------------------------------------------------ checked loads


def load_checked(landed: DataFrame, bronze_table: str, silver_table: str, audit_table: str) -> None:
    """Store one delivery in bronze, and publish it to silver if its discard rate fits the history.

    A delivery is held if the percentage of its rows that fail a time rule is more than
    twice the mean of all deliveries published before. A held one stays in bronze, enters
    neither silver nor later means, and is named in a warning. The tables are created
    if they don't exist. Every delivery adds a row to the audit table.
    """
    spark, period = landed.sparkSession, ["file_year", "file_month"]
    rows = trips.bronze_rows(landed).select(*BRONZE_COLUMNS)
    for table, empty, keys in ((bronze_table, rows, BRONZE_PARTITIONS), (silver_table, trips.silver_rows(rows).select(*SILVER_COLUMNS), SILVER_PARTITIONS)):
        if not spark.catalog.tableExists(table):
            tables.publish(empty.limit(0), table, partition_by=keys)
    (rate,) = curation.discard_rates(trips.curate(trips.conform_landed(landed, keep=period), keep=period)).collect()
    published = []
    if spark.catalog.tableExists(audit_table):  # one row per delivery
        published = spark.table(audit_table).where("status = 'published'").select(*period, "fail_percent").collect()
    usual = sum(r.fail_percent for r in published) / len(published) if published else None
    held = usual is not None and rate.fail_percent > 2 * usual
    bronze = tables.read_table(spark, bronze_table)
    own = (F.col("year") == rate.file_year) & (F.col("month") == rate.file_month)
    months = [] if held else layers.touched_months(trips.curate(bronze.where(own)).unionByName(trips.curate(rows)))
    tables.replace_partitions(rows, bronze_table)
    if held:
        log.warning("delivery %s-%02d held: %.2f%% of its rows fail, %.2f%% are usual", rate.file_year, rate.file_month, rate.fail_percent, usual)
    else:
        shown = own
        for r in published:
            shown = shown | ((F.col("year") == r.file_year) & (F.col("month") == r.file_month))
        layers.rebuild_months(silver_table, tables.read_table(spark, bronze_table).where(shown), months)
    audit = landed.sparkSession.createDataFrame(
        [(rate.file_year, rate.file_month, rate.rows_in, rate.fail_percent, "held" if held else "published", tables.read_table(spark, silver_table).count())],
        "file_year int, file_month int, rows_in long, fail_percent double, status string, silver_rows long",
    )
    audit.write.mode("append").saveAsTable(audit_table)


def load_all_checked(landed: DataFrame, namespace: str) -> DataFrame:
    """Load every delivery in ``landed`` in order of its period by :func:`load_checked`; returns the audit."""
    names = [f"{namespace}.{name}" for name in ("bronze_trips", "silver_trips", "delivery_audit")]
    for year, month in sorted(tuple(r) for r in landed.select("file_year", "file_month").distinct().collect()):
        load_checked(landed.where((F.col("file_year") == year) & (F.col("file_month") == month)), *names)
    return tables.read_table(landed.sparkSession, names[2])
