"""Curation steps of the yellow trips, each exposed as its own query.

These show what every step of the silver build does to the curated rows:
the projection, each time rule alone, de-duplication, the cleaning as a
whole, its audit, the quarantine of removed rows and the per-file and
per-delivery statistics of rule failures.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import percent
from tierlake.operators import quality
from tierlake.plans import trips
from tierlake.plans.layers import observed_clean
from tierlake.plans.trips import CURATED_COLUMNS, CURATED_SQL, SILVER_SQL, WINDOW_END, WINDOW_START
from tierlake.session import cut_lineage
from tierlake.sources import tables

log = logging.getLogger(__name__)

# Time rules as SQL predicates, one per rule, in the order they are checked.
NULL_TIME_SQL = "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL"
REVERSED_SQL = "tpep_dropoff_datetime < tpep_pickup_datetime"
OUT_OF_WINDOW_SQL = (
    f"NOT (tpep_pickup_datetime >= TIMESTAMP '{WINDOW_START}' AND tpep_pickup_datetime < TIMESTAMP '{WINDOW_END}')"
)
REASON_SQL = f"""CASE WHEN {NULL_TIME_SQL} THEN 'null_time'
            WHEN {REVERSED_SQL} THEN 'reversed'
            WHEN {OUT_OF_WINDOW_SQL} THEN 'out_of_window' END"""


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return trips.curated_yellow(spark, root)


def curated_projection(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips narrowed to the nine consumer columns, repeats kept."""
    return _curated(spark, root)


CURATED_PROJECTION_SQL = CURATED_SQL


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Curated trips with pickup year, month and hour of day added."""
    return trips.with_calendar(_curated(spark, root))


CALENDAR_COLUMNS_SQL = f"""
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM ({CURATED_SQL}) c
"""


def rule_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Curated trips with both a pickup and a dropoff time."""
    return quality.apply_rules(_curated(spark, root), [trips.rules()[0]])


RULE_NOT_NULL_SQL = f"SELECT * FROM ({CURATED_SQL}) c WHERE NOT ({NULL_TIME_SQL})"


def rule_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Curated trips whose dropoff is not before their pickup."""
    return quality.apply_rules(_curated(spark, root), [trips.rules()[1]])


RULE_ORDERED_SQL = f"SELECT * FROM ({CURATED_SQL}) c WHERE tpep_dropoff_datetime >= tpep_pickup_datetime"


def rule_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Curated trips whose pickup lies in the study window."""
    return quality.apply_rules(_curated(spark, root), [trips.rules()[2]])


RULE_TIME_RANGE_SQL = f"""
SELECT * FROM ({CURATED_SQL}) c
WHERE tpep_pickup_datetime >= TIMESTAMP '{WINDOW_START}' AND tpep_pickup_datetime < TIMESTAMP '{WINDOW_END}'
"""


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct curated 9-tuple; no time rule applied."""
    return quality.dedup(_curated(spark, root), CURATED_COLUMNS)


DEDUP_ROWS_SQL = f"SELECT DISTINCT * FROM ({CURATED_SQL}) c"


def quality_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning as a whole: distinct curated rows passing every time rule.

    The rows before and after cleaning and the percent removed are logged. They
    are counted while the cleaned rows are written to the shared folder.
    """
    cleaned, audit = observed_clean(_curated(spark, root))
    cleaned = cut_lineage(cleaned)
    log.info("cleaning: %s", audit.summary())
    return cleaned


QUALITY_CLEAN_SQL = f"""
SELECT DISTINCT * FROM ({CURATED_SQL}) c
WHERE NOT ({NULL_TIME_SQL}) AND NOT ({REVERSED_SQL}) AND NOT ({OUT_OF_WINDOW_SQL})
"""


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows before and after cleaning and the percent removed."""
    curated = _curated(spark, root)
    return quality.audit(curated, trips.clean(curated))


QUALITY_AUDIT_SQL = f"""
SELECT b AS rows_before, a AS rows_after, COALESCE(100.0 * (b - a) / NULLIF(b, 0), 0.0) AS removed_percent
FROM (SELECT (SELECT COUNT(*) FROM ({CURATED_SQL}) c) AS b, (SELECT COUNT(*) FROM ({SILVER_SQL}) s) AS a) t
"""


def duplicate_groups_report(spark: SparkSession, root: str) -> DataFrame:
    """Curated tuples occurring more than once, with their number of copies."""
    counts = _curated(spark, root).groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


DUPLICATE_GROUPS_REPORT_SQL = f"""
SELECT *, COUNT(*) AS copies FROM ({CURATED_SQL}) c GROUP BY ALL HAVING COUNT(*) >= 2
"""


def rejected_rows(curated: DataFrame) -> DataFrame:
    """Every curated row that cleaning removes, with the reason.

    A tuple failing a rule gives all its copies with the first failed rule;
    a passing tuple gives all copies but one with reason 'repeat'.
    """
    return quality.split_outcomes(curated, trips.rules(), CURATED_COLUMNS, kept=None, column="reason")


def rejected_rows_with_reason(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: write every removed curated row with its reason to a table.

    The rows are written to a quarantine table in a fresh schema and the
    stored table is returned; its count plus the silver count equals the
    curated count.
    """
    rejected = rejected_rows(_curated(spark, root))
    ns = tables.fresh_namespace(spark, "quarantine")
    return tables.publish(rejected, f"{ns}.rejected_trips", partition_by=("reason",))


REJECTED_ROWS_WITH_REASON_SQL = f"""
WITH g AS (SELECT *, COUNT(*) AS n FROM ({CURATED_SQL}) c GROUP BY ALL),
     r AS (SELECT *, {REASON_SQL} AS reason FROM g),
     k AS (SELECT *, CASE WHEN reason IS NULL THEN n - 1 ELSE n END AS k FROM r)
SELECT {", ".join(CURATED_COLUMNS)}, COALESCE(reason, 'repeat') AS reason
FROM (SELECT *, UNNEST(range(k)) AS i FROM k WHERE k > 0) x
"""


def rule_failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: its rows and how many fail each time rule first."""
    curated = trips.curate(trips.conform_landed(trips.landed_yellow(spark, root), keep=["source_file"]), keep=["source_file"])
    return quality.failure_counts(curated, trips.rules(), ["source_file"])


RULE_FAILURES_BY_FILE_SQL = f"""
SELECT source_file, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE reason = 'null_time') AS null_time,
       COUNT(*) FILTER (WHERE reason = 'reversed') AS reversed,
       COUNT(*) FILTER (WHERE reason = 'out_of_window') AS out_of_window
FROM (SELECT source_file, {REASON_SQL} AS reason FROM yellow_trips) t
GROUP BY 1
"""


def discard_rates(curated_by_delivery: DataFrame) -> DataFrame:
    """Per delivery period: rows, rows failing a time rule and their percent."""
    passes = quality.all_pass(trips.rules())
    per_period = curated_by_delivery.groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.coalesce(passes, F.lit(False))).alias("rows_failed"),
    )
    return per_period.withColumn("fail_percent", percent("rows_failed", "rows_in"))


def flag_discard_rates(history: DataFrame) -> DataFrame:
    """Flag each period whose fail percent exceeds twice the mean of all earlier periods.

    ``history`` holds audited periods; when a period was audited more than
    once, its latest audit counts. The window runs over one row per delivery
    period. The first period is never flagged.
    """
    latest = Window.partitionBy("file_year", "file_month").orderBy(F.col("audited_at").desc())
    current = history.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "audited_at")
    earlier = Window.orderBy("file_year", "file_month").rowsBetween(Window.unboundedPreceding, -1)
    baseline = F.avg("fail_percent").over(earlier)
    flagged = F.coalesce(F.col("fail_percent") > F.lit(2.0) * baseline, F.lit(False))
    return current.withColumn("flagged", flagged)


def audit_discard_rates(curated_by_delivery: DataFrame, audit_table: str) -> DataFrame:
    """Append this load's per-period audit to ``audit_table`` and flag against history.

    Every load adds its rows (with the audit time) to the audit table, so a
    later load compares its periods with all earlier delivery periods ever
    audited, not only those in its own input. Returns the flags of the
    periods this load audited.
    """
    spark = curated_by_delivery.sparkSession
    loaded_at = F.lit(dt.datetime.now(dt.timezone.utc))
    tables.ensure_namespace(spark, audit_table)
    discard_rates(curated_by_delivery).withColumn("audited_at", loaded_at).write.mode("append").format("parquet").saveAsTable(audit_table)
    spark.catalog.refreshTable(audit_table)
    history = spark.table(audit_table)
    periods = history.where(F.col("audited_at") == loaded_at).select("file_year", "file_month")
    return flag_discard_rates(history).join(periods, on=["file_year", "file_month"], how="left_semi").select(
        "file_year", "file_month", "rows_in", "rows_failed", "fail_percent", "flagged"
    ).orderBy("file_year", "file_month")


def discard_rate_alert(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month, the share of rows failing the time rules, flagged
    when it exceeds twice the average of all earlier months.

    The load's audit is kept in an audit table (here in a fresh schema) for
    comparison by later loads.
    """
    keep = ["file_year", "file_month"]
    curated = trips.curate(trips.conform_landed(trips.landed_yellow(spark, root), keep=keep), keep=keep)
    ns = tables.fresh_namespace(spark, "audit")
    return audit_discard_rates(curated, f"{ns}.discard_audit")


DISCARD_RATE_ALERT_SQL = f"""
SELECT file_year, file_month, rows_in, rows_failed, fail_percent,
       COALESCE(fail_percent > 2 * AVG(fail_percent) OVER (ORDER BY file_year, file_month
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS flagged
FROM (SELECT file_year, file_month, COUNT(*) AS rows_in,
             COUNT(*) FILTER (WHERE ({REASON_SQL}) IS NOT NULL) AS rows_failed,
             100.0 * COUNT(*) FILTER (WHERE ({REASON_SQL}) IS NOT NULL) / COUNT(*) AS fail_percent
      FROM yellow_trips GROUP BY 1, 2) t
"""
