"""Queries over the landed (bronze-level) rows and the publisher's manifest.

They look at deliveries as delivered: schema drift between files, rows per
file, late and misfiled rows, rate codes and flags that the silver layer
drops, and the reconciliation of the manifest with what actually landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.columns import normalized_flag, percent
from tierlake.operators import quality, reports, schema
from tierlake.plans import trips
from tierlake.plans.trips import (
    BRONZE_YELLOW_SQL,
    CONFORMED_REDELIVERY_SQL,
    CURATED_COLUMNS,
    CURATED_SQL,
    LANDED_LINEAGE,
    TRIP_SCHEMA,
    WINDOW_END,
    WINDOW_START,
)
from tierlake.sources import landing

TRIP_TABLES = ("yellow_trips", "yellow_redelivery", "green_trips")


# ------------------------------------------------------------ schema drift


def drifted_union_scan(spark: SparkSession, root: str) -> DataFrame:
    """Both yellow deliveries (original and re-issue) as one conformed relation.

    The files of both tables are grouped by footer schema and each group is
    conformed to the canonical columns; the lineage columns become the
    delivery year, month and source path. No row is dropped.
    """
    paths = [trips.table_path(root, "yellow_trips"), trips.table_path(root, "yellow_redelivery")]
    landed = landing.read_drifted(spark, paths, TRIP_SCHEMA, keep=LANDED_LINEAGE)
    return trips.bronze_rows(landed, stamp=False)


DRIFTED_UNION_SCAN_SQL = f"{BRONZE_YELLOW_SQL}\nUNION ALL\n{CONFORMED_REDELIVERY_SQL}"


def conform_trip_schema(spark: SparkSession, root: str) -> DataFrame:
    """The re-issued March delivery conformed to the 19 canonical columns."""
    return schema.conform(trips.read(spark, root, "yellow_redelivery"), TRIP_SCHEMA)


CONFORM_TRIP_SCHEMA_SQL = "SELECT * EXCLUDE (year, month, _source_file) FROM (" + CONFORMED_REDELIVERY_SQL + ") r"


def _file_schemas(spark: SparkSession, root: str) -> dict[str, list[StructType]]:
    return {name: landing.file_schemas(spark, [trips.table_path(root, name)]) for name in TRIP_TABLES}


def landing_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Every missing, extra, re-cased or re-typed column in any file of each trip table."""
    return schema.drift_report(spark, _file_schemas(spark, root), TRIP_SCHEMA, ignore=LANDED_LINEAGE)


# Spark type names of the engine-side column types of the input tables.
_TYPE_NAMES_SQL = """CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                  WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END"""

_SOURCE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name AS name, {_TYPE_NAMES_SQL} AS type FROM (DESCRIBE {t})"
    for t in TRIP_TABLES
)

_CANONICAL_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{f.name}', '{f.dataType.simpleString()}')" for f in TRIP_SCHEMA.fields
) + ") c(name, type)"

LANDING_SCHEMA_DRIFT_REPORT_SQL = f"""
WITH src AS (SELECT * FROM ({_SOURCE_COLUMNS_SQL}) x
             WHERE lower(name) NOT IN ({", ".join(f"'{c}'" for c in LANDED_LINEAGE)})),
     canon AS ({_CANONICAL_SQL}),
     tabs AS (SELECT DISTINCT table_name FROM src),
     matched AS (SELECT s.table_name, c.name AS canonical, s.name AS source, c.type AS ctype, s.type AS stype
                 FROM src s JOIN canon c ON lower(s.name) = c.name)
SELECT t.table_name, c.name AS column_name, 'missing' AS issue, CAST(NULL AS VARCHAR) AS source_type
FROM tabs t, canon c
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.table_name = t.table_name AND m.canonical = c.name)
UNION ALL SELECT table_name, canonical, 'case', stype FROM matched WHERE source <> canonical
UNION ALL SELECT table_name, canonical, 'type', stype FROM matched WHERE stype <> ctype
UNION ALL SELECT s.table_name, s.name, 'extra', s.type FROM src s
          WHERE NOT EXISTS (SELECT 1 FROM canon c WHERE c.name = lower(s.name))
"""


def missing_required(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, missing_column) for each required column that some file of a table lacks."""
    rows = [
        (name, column)
        for name, schemas in _file_schemas(spark, root).items()
        for one in schemas
        for column in schema.missing_columns(one, trips.REQUIRED_COLUMNS)
    ]
    return spark.createDataFrame(list(dict.fromkeys(rows)), "table_name string, missing_column string")


def check_required(spark: SparkSession, root: str) -> None:
    """Fail with one error naming every required column any trip table lacks."""
    missing = [f"{r.table_name}.{r.missing_column}" for r in missing_required(spark, root).collect()]
    if missing:
        raise schema.MissingColumnsError(missing, where="trip tables")


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """The required-column report: one row per table and column it cannot supply."""
    return missing_required(spark, root)


REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH src AS ({_SOURCE_COLUMNS_SQL}),
     req AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in trips.REQUIRED_COLUMNS)}) r(name))
SELECT t.table_name, r.name AS missing_column
FROM (SELECT DISTINCT table_name FROM src) t, req r
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.table_name = t.table_name AND lower(s.name) = lower(r.name))
"""


# ------------------------------------------------------------ volumes


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows read from the landed yellow files, repeats included."""
    return trips.landed_yellow(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM yellow_trips"


def rows_per_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per source file with its delivery period."""
    return reports.count_by(
        trips.landed_yellow(spark, root), ["source_file", "file_year", "file_month"], name="row_count"
    )


ROWS_PER_SOURCE_FILE_SQL = (
    "SELECT source_file, file_year, file_month, COUNT(*) AS row_count FROM yellow_trips GROUP BY 1, 2, 3"
)


def revenue_by_rate_code(spark: SparkSession, root: str) -> DataFrame:
    """Landed trips and mean total per rate code (NULL a code of its own)."""
    bronze = trips.conform_landed(trips.landed_yellow(spark, root))
    out = reports.average_by(bronze, ["ratecodeid"], "total_amount", "avg_total_amount")
    return out.withColumnRenamed("ratecodeid", "RatecodeID")


REVENUE_BY_RATE_CODE_SQL = """
SELECT RatecodeID, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM yellow_trips GROUP BY 1
"""


def store_forward_share(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month, the share of trips held in the vehicle before sending."""
    flag = normalized_flag(F.regexp_replace("store_and_fwd_flag", r"^\s+|\s+$", ""))
    out = trips.landed_yellow(spark, root).groupBy("file_year", "file_month").agg(
        F.count_if(flag == "Y").alias("flagged_rows"),
        F.count_if(flag.isin("Y", "N")).alias("known_rows"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.select(
        "file_year", "file_month", "flagged_rows", "known_rows",
        (F.col("_rows") - F.col("known_rows")).alias("unknown_rows"),
        percent("flagged_rows", "known_rows").alias("y_percent"),
    ).orderBy("file_year", "file_month")


STORE_FORWARD_SHARE_SQL = r"""
SELECT file_year, file_month,
       COUNT(*) FILTER (WHERE f = 'Y') AS flagged_rows,
       COUNT(*) FILTER (WHERE f IN ('Y', 'N')) AS known_rows,
       COUNT(*) FILTER (WHERE f IS NULL OR f NOT IN ('Y', 'N')) AS unknown_rows,
       100.0 * COUNT(*) FILTER (WHERE f = 'Y') / NULLIF(COUNT(*) FILTER (WHERE f IN ('Y', 'N')), 0) AS y_percent
FROM (SELECT *, UPPER(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) AS f FROM yellow_trips) t
GROUP BY 1, 2
"""


def card_tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup hour, the mean tip as a percent of fare of card trips.

    Bronze rows are de-duplicated over all their data and lineage columns
    first; card-paid rows with a positive fare and an in-window pickup count.
    """
    bronze = trips.bronze_yellow(spark, root, stamp=False)
    distinct = quality.dedup(bronze)
    pickup = F.col("tpep_pickup_datetime")
    card = distinct.where(
        (F.col("payment_type") == 1)
        & (F.col("fare_amount") > 0)
        & (pickup >= F.lit(WINDOW_START).cast("timestamp_ntz"))
        & (pickup < F.lit(WINDOW_END).cast("timestamp_ntz"))
    )
    tip_pct = F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount")
    return card.groupBy(F.hour(pickup).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg(tip_pct).alias("avg_tip_percent")
    ).orderBy("pickup_hour")


CARD_TIP_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count,
       AVG(100.0 * tip_amount / fare_amount) AS avg_tip_percent
FROM (SELECT DISTINCT * FROM ({BRONZE_YELLOW_SQL}) b) d
WHERE payment_type = 1 AND fare_amount > 0
  AND tpep_pickup_datetime >= TIMESTAMP '{WINDOW_START}' AND tpep_pickup_datetime < TIMESTAMP '{WINDOW_END}'
GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows by delivery period and pickup period, flagging misfiled rows."""
    pickup = F.col("tpep_pickup_datetime")
    rows = trips.landed_yellow(spark, root).select(
        "file_year", "file_month", F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month")
    )
    counts = reports.count_by(rows, ["file_year", "file_month", "pickup_year", "pickup_month"], name="row_count", order=False)
    same = (F.col("pickup_year") == F.col("file_year")) & (F.col("pickup_month") == F.col("file_month"))
    return counts.withColumn("in_file_period", same)


LATE_ARRIVAL_REPORT_SQL = """
SELECT file_year, file_month, py AS pickup_year, pm AS pickup_month, COUNT(*) AS row_count,
       (py = file_year AND pm = file_month) AS in_file_period
FROM (SELECT file_year, file_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS py,
             CAST(month(tpep_pickup_datetime) AS INTEGER) AS pm FROM yellow_trips) t
GROUP BY 1, 2, 3, 4
"""


# ------------------------------------------------------------ manifest


def _landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source file over every trip table (partial counts per task)."""
    frames = [trips.read(spark, root, name).select("source_file") for name in TRIP_TABLES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"))


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries, a repeated entry (same delivery id) counted once."""
    return trips.read(spark, root, "file_deliveries").dropDuplicates(["delivery_id"])


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per announced file: whether it landed and how many rows it brought;
    plus landed files the manifest does not announce."""
    manifest = _manifest(spark, root).select("delivery_id", "fleet", "file_name")
    files = _landed_files(spark, root)
    joined = manifest.join(files, manifest["file_name"] == files["source_file"], "full_outer")
    rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "delivery_id",
        "fleet",
        F.coalesce(F.col("file_name"), F.col("source_file")).alias("file_name"),
        rows.alias("landed_rows"),
        (rows > 0).alias("landed"),
    )


MANIFEST_RECONCILIATION_SQL = """
WITH m AS (SELECT DISTINCT ON (delivery_id) delivery_id, fleet, file_name FROM file_deliveries),
     f AS (SELECT source_file, COUNT(*) AS n FROM (
             SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM yellow_redelivery
             UNION ALL SELECT source_file FROM green_trips) u GROUP BY 1)
SELECT m.delivery_id, m.fleet, COALESCE(m.file_name, f.source_file) AS file_name,
       COALESCE(f.n, 0) AS landed_rows, COALESCE(f.n, 0) > 0 AS landed
FROM m FULL OUTER JOIN f ON m.file_name = f.source_file
"""


def pending_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Announced files that have not landed in any trip table yet."""
    manifest = _manifest(spark, root)
    files = _landed_files(spark, root).select("source_file")
    pending = manifest.join(files, manifest["file_name"] == files["source_file"], "left_anti")
    return pending.select("delivery_id", "fleet", "file_year", "file_month", "file_name", "published_at")


PENDING_DELIVERIES_SQL = """
SELECT DISTINCT ON (delivery_id) delivery_id, fleet, file_year, file_month, file_name, published_at
FROM file_deliveries d
WHERE NOT EXISTS (SELECT 1 FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM yellow_redelivery
                  UNION ALL SELECT source_file FROM green_trips) u WHERE u.source_file = d.file_name)
"""


def republished_month_diff(spark: SparkSession, root: str) -> DataFrame:
    """Trips added and removed by the March re-issue, as multiset differences.

    Old and new curated rows are tagged and counted per 9-tuple in one
    aggregate (partial counts per task); tuples with unequal counts give one
    row with the difference.
    """
    old = trips.curate(trips.conform_landed(trips.landed_yellow(spark, root).where(F.col("file_month") == 3)))
    new = trips.curate(trips.conform_landed(trips.read(spark, root, "yellow_redelivery")))
    tagged = old.withColumn("_d", F.lit(-1)).unionByName(new.withColumn("_d", F.lit(1)))
    diff = tagged.groupBy(*CURATED_COLUMNS).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *CURATED_COLUMNS,
        F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("_d")).cast("bigint").alias("copies"),
    )


REPUBLISHED_MONTH_DIFF_SQL = f"""
WITH o AS (SELECT *, -1 AS d FROM ({CURATED_SQL.replace("FROM yellow_trips", "FROM yellow_trips WHERE file_month = 3")}) a),
     n AS (SELECT *, 1 AS d FROM ({CURATED_SQL.replace("FROM yellow_trips", "FROM yellow_redelivery")}) b),
     g AS (SELECT {", ".join(CURATED_COLUMNS)}, SUM(d) AS d FROM (SELECT * FROM o UNION ALL SELECT * FROM n) u
           GROUP BY {", ".join(CURATED_COLUMNS)})
SELECT {", ".join(CURATED_COLUMNS)}, CASE WHEN d > 0 THEN 'added' ELSE 'removed' END AS change,
       CAST(ABS(d) AS BIGINT) AS copies
FROM g WHERE d <> 0
"""
