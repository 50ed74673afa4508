"""The taxi-trip dataset: schemas, curation rules and the lazy layer plans.

This module is the only place that knows taxi column names. It turns the
landed trip rows into the bronze layer (the fixed 19-column schema plus
lineage) and the silver layer (nine curated columns, cleaned, with calendar
parts). Every function here is lazy; writing tables is left to
:mod:`tierlake.plans.layers`.

Input tables are read from a folder holding one Parquet data set per table,
named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierlake.operators import quality, schema
from tierlake.operators.schema import Projected
from tierlake.sources import landing, tables

# The canonical yellow-trip schema of the bronze layer: the 19 data columns,
# lower-case, in the publisher's order, with their fixed types.
TRIP_SCHEMA = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)

# Lineage columns of landed rows: the delivery period and path of their file.
LANDED_LINEAGE = ("file_year", "file_month", "source_file")

# Bronze lineage: delivery year and month (the table partitions), source path
# and load time.
BRONZE_PARTITIONS = ("year", "month")
BRONZE_COLUMNS = [f.name for f in TRIP_SCHEMA.fields] + ["year", "month", "_source_file", "_ingestion_timestamp"]

# The nine curated (consumer) columns: output name, bronze source, type.
CURATED = [
    Projected("VendorID", "vendorid", IntegerType()),
    Projected("tpep_pickup_datetime", "tpep_pickup_datetime", TimestampNTZType()),
    Projected("tpep_dropoff_datetime", "tpep_dropoff_datetime", TimestampNTZType()),
    Projected("passenger_count", "passenger_count", IntegerType()),
    Projected("total_amount", "total_amount", DoubleType()),
    Projected("trip_distance", "trip_distance", DoubleType()),
    Projected("PULocationID", "pulocationid", IntegerType()),
    Projected("DOLocationID", "dolocationid", IntegerType()),
    Projected("payment_type", "payment_type", IntegerType()),
]
CURATED_COLUMNS = [c.name for c in CURATED]

# Columns the consumer layer cannot do without.
REQUIRED_COLUMNS = ["VendorID", "passenger_count", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime"]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The study window of the silver layer: pickups from January to May 2023,
# upper bound excluded.
WINDOW_START = "2023-01-01 00:00:00"
WINDOW_END = "2023-06-01 00:00:00"

SILVER_PARTITIONS = ("pickup_year", "pickup_month")
SILVER_COLUMNS = CURATED_COLUMNS + ["pickup_year", "pickup_month", "pickup_hour"]

# Names of the silver rules, in the order they are checked; they double as
# the rejection reasons of quarantined rows.
RULE_NAMES = ("null_time", "reversed", "out_of_window")


def rules() -> list[quality.Rule]:
    """The silver time rules: both times present, ordered, pickup in the window."""
    return [
        quality.not_null("null_time", PICKUP, DROPOFF),
        quality.ordered("reversed", PICKUP, DROPOFF),
        quality.in_range("out_of_window", PICKUP, WINDOW_START, WINDOW_END),
    ]

# Zone lookup: service zones that count as airports.
AIRPORT_SERVICE_ZONES = ("Airports", "Outer Airport")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<table>.parquet`` data sets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


# ---------------------------------------------------------------- bronze


def conform_landed(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform landed rows to the 19 canonical columns; keep ``keep`` as is."""
    return schema.conform(landed, TRIP_SCHEMA, keep=keep)


def bronze_rows(landed: DataFrame, loaded_at: str | None = None, stamp: bool = True) -> DataFrame:
    """Bronze rows from landed rows that carry their file's lineage columns.

    The 19 data columns are conformed; ``year`` and ``month`` are the file's
    delivery period and ``_source_file`` its path. With ``stamp`` a load time
    shared by all rows is added (``loaded_at`` fixes it).
    """
    lineage = {
        "year": F.col("file_year").cast("int"),
        "month": F.col("file_month").cast("int"),
        "_source_file": F.col("source_file").cast("string"),
    }
    df = schema.conform(landed, TRIP_SCHEMA, keep=LANDED_LINEAGE).withColumns(lineage)
    df = df.drop(*LANDED_LINEAGE)
    if stamp:
        df = schema.stamp(df, loaded_at)
    return df


# ---------------------------------------------------------------- silver


def curate(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Narrow bronze rows to the nine curated columns (repeats kept).

    Fails first, naming every missing required column, if the input cannot
    supply them.
    """
    schema.require(bronze, REQUIRED_COLUMNS, where="bronze trips")
    return schema.project(bronze, CURATED, keep=keep)


def clean(curated: DataFrame) -> DataFrame:
    """Remove repeats over the nine columns and keep rows passing the time rules."""
    return quality.clean(curated, rules(), key=CURATED_COLUMNS)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add pickup year, month and hour of the pickup wall-clock time."""
    return schema.calendar(df, PICKUP, prefix="pickup")


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver rows: curated, cleaned and with calendar parts (12 columns)."""
    return with_calendar(clean(curate(bronze)))


# ---------------------------------------------------------------- sources


def landed_yellow(spark: SparkSession, root: str) -> DataFrame:
    """The landed yellow-trip rows, as delivered, with their file lineage."""
    return read(spark, root, "yellow_trips")


def landed_yellow_drifted(spark: SparkSession, root: str) -> DataFrame:
    """The same rows conformed file by file, so original and re-issued files may lie together."""
    return landing.read_drifted(spark, [table_path(root, "yellow_trips")], TRIP_SCHEMA, keep=LANDED_LINEAGE, required=REQUIRED_COLUMNS)


def bronze_yellow(spark: SparkSession, root: str, loaded_at: str | None = None, stamp: bool = True) -> DataFrame:
    """Bronze rows of the landed yellow trips (lazy; nothing is written)."""
    return bronze_rows(landed_yellow(spark, root), loaded_at=loaded_at, stamp=stamp)


def curated_yellow(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Curated rows of the landed yellow trips (nine columns, repeats kept)."""
    bronze = conform_landed(landed_yellow(spark, root), keep=keep)
    return curate(bronze, keep=keep)


def silver_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the landed yellow trips, computed lazily."""
    return silver_rows(bronze_yellow(spark, root, stamp=False))


def silver_trips(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """The yellow silver rows: those of a stored table, or else derived from the landed rows."""
    return tables.read_table(spark, silver_table, SILVER_COLUMNS) if silver_table else silver_yellow(spark, root)


def zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup (``location_id``, ``borough``, ``zone``, ``service_zone``)."""
    return read(spark, root, "taxi_zones")


# Green trips name their meter times lpep_*; everything else maps as yellow.
GREEN_CURATED = [
    Projected("VendorID", "VendorID", IntegerType()),
    Projected("tpep_pickup_datetime", "lpep_pickup_datetime", TimestampNTZType()),
    Projected("tpep_dropoff_datetime", "lpep_dropoff_datetime", TimestampNTZType()),
    Projected("passenger_count", "passenger_count", IntegerType()),
    Projected("total_amount", "total_amount", DoubleType()),
    Projected("trip_distance", "trip_distance", DoubleType()),
    Projected("PULocationID", "PULocationID", IntegerType()),
    Projected("DOLocationID", "DOLocationID", IntegerType()),
    Projected("payment_type", "payment_type", IntegerType()),
]


def silver_green(spark: SparkSession, root: str) -> DataFrame:
    """Green trips through the same curation, rules and window as yellow."""
    curated = schema.project(read(spark, root, "green_trips"), GREEN_CURATED)
    return with_calendar(clean(curated))


def fleets(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of both fleets stacked, with a ``fleet`` label.

    Repeats are removed within each fleet; a trip recorded by both fleets
    stays twice, once per label.
    """
    yellow = silver_yellow(spark, root).withColumn("fleet", F.lit("yellow"))
    green = silver_green(spark, root).withColumn("fleet", F.lit("green"))
    return yellow.unionByName(green)


# ---------------------------------------------------------------- the layers in SQL
# Plain SQL statements of the same layers, written for an engine that reads
# the input tables as views named after them. Tests run them in DuckDB and
# compare their rows with the Spark plans above.

# Curated rows: the nine consumer columns of every landed yellow row.
CURATED_SQL = """
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       TRY_CAST(TRUNC(passenger_count) AS INTEGER) AS passenger_count,
       total_amount,
       trip_distance,
       TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
       TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
       TRY_CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips
"""

# Silver rows: distinct curated rows with present, ordered, in-window times,
# plus the calendar parts of the pickup.
SILVER_SQL = f"""
SELECT *,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM (SELECT DISTINCT * FROM ({CURATED_SQL}) c
      WHERE tpep_pickup_datetime IS NOT NULL
        AND tpep_dropoff_datetime IS NOT NULL
        AND tpep_dropoff_datetime >= tpep_pickup_datetime
        AND tpep_pickup_datetime >= TIMESTAMP '{WINDOW_START}'
        AND tpep_pickup_datetime < TIMESTAMP '{WINDOW_END}') s
"""


# SQL names of the canonical column types.
_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def _conformed_sql(table: str) -> str:
    """SQL of a landed table conformed to the canonical columns plus lineage."""
    names = ",\n       ".join(
        f"TRY_CAST({f.name} AS {_SQL_TYPES[f.dataType.simpleString()]}) AS {f.name}" for f in TRIP_SCHEMA.fields
    )
    return f"SELECT {names},\n       file_year AS year, file_month AS month, source_file AS _source_file\nFROM {table}"

# Bronze rows (without load time) of the landed yellow trips; names resolve
# ignoring case, as the conform step matches them.
BRONZE_YELLOW_SQL = _conformed_sql("yellow_trips")

# The re-issued March delivery conformed to the same 19 columns and lineage.
CONFORMED_REDELIVERY_SQL = _conformed_sql("yellow_redelivery")
