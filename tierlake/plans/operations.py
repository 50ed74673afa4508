"""Reports for running the service: damaged deliveries, unexplained charges, idle cabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import round_half_up
from tierlake.plans import trips
from tierlake.plans.layers import build_silver
from tierlake.sources import tables

CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee",
]
HALF_A_CENT = 0.005


class DamagedFilesError(ValueError):
    """Raised when landed files differ from what was announced."""


# ------------------------------------------------------------ deliveries


def verify_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Status of every announced file: missing, wrong_size, wrong_checksum, unverified or ok.

    Sizes and checksums are taken where the files are read, so their bytes are
    never shuffled.
    """
    announced = manifest.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("size_bytes").alias("size_bytes"),
        F.max(F.lower("checksum")).alias("checksum"),
    )
    landed = files.select("file_id", F.octet_length("content").cast("bigint").alias("landed_bytes"), F.md5("content").alias("md5"))
    status = (
        F.when(F.col("landed_bytes").isNull(), "missing")
        .when(F.col("size_bytes") != F.col("landed_bytes"), "wrong_size")
        .when(F.col("checksum") != F.col("md5"), "wrong_checksum")
        .when(F.col("checksum").isNull(), "unverified")
        .otherwise("ok")
    )
    return announced.join(landed, "file_id", "left").select("file_id", "file_name", "landed_bytes", status.alias("status"))


def require_intact(verified: DataFrame) -> None:
    """Stop a load that would read damaged files, naming all of them."""
    damaged = verified.where("status IN ('wrong_size', 'wrong_checksum')").orderBy("file_name", "file_id").collect()
    if damaged:
        raise DamagedFilesError("damaged files: " + ", ".join(f"{r.file_name} ({r.status})" for r in damaged))


def landed_file_verification(spark: SparkSession, root: str) -> DataFrame:
    """Whether the archived files landed as announced."""
    return verify_files(spark.read.parquet(f"{root}/archive_manifest.parquet"), spark.read.parquet(f"{root}/archive_files.parquet"))


LANDED_FILE_VERIFICATION_SQL = """
SELECT m.file_id, m.file_name, octet_length(f.content)::BIGINT AS landed_bytes,
       CASE WHEN f.file_id IS NULL THEN 'missing'
            WHEN m.size_bytes <> octet_length(f.content) THEN 'wrong_size'
            WHEN lower(m.checksum) <> md5(f.content) THEN 'wrong_checksum'
            WHEN m.checksum IS NULL THEN 'unverified' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM archive_manifest) m LEFT JOIN archive_files f USING (file_id)
"""


# ------------------------------------------------------------ charges


def charge_breakdown_check(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery and vendor, landed rows whose charges don't add up to the total."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGES[1:]), F.coalesce(F.col(CHARGES[0]), F.lit(0.0)))
    gap = F.abs(F.col("total_amount") - parts)
    incomplete = F.greatest(*(F.col(c).isNull().cast("int") for c in CHARGES)) == 1
    rows = trips.read(spark, root, "yellow_trips").withColumns({"gap": gap, "incomplete": incomplete})
    unexplained = F.coalesce(F.col("gap") > HALF_A_CENT, F.lit(False))
    return rows.groupBy("file_year", "file_month", "VendorID").agg(
        F.count("*").alias("row_count"),
        F.count_if(unexplained).alias("unexplained_rows"),
        F.count_if(unexplained & F.col("incomplete")).alias("incomplete_rows"),
        F.coalesce(F.sum(F.when(unexplained, F.col("gap"))), F.lit(0.0)).alias("gap_amount"),
    )


CHARGE_BREAKDOWN_CHECK_SQL = f"""
WITH g AS (SELECT *, abs(total_amount - ({" + ".join(f"coalesce({c}, 0)" for c in CHARGES)})) AS gap FROM yellow_trips)
SELECT file_year, file_month, VendorID, count(*) AS row_count,
       count(*) FILTER (gap > 0.005) AS unexplained_rows,
       count(*) FILTER (gap > 0.005 AND ({" OR ".join(f"{c} IS NULL" for c in CHARGES)})) AS incomplete_rows,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS gap_amount
FROM g GROUP BY ALL
"""


# ------------------------------------------------------------ cabs


def zone_hourly_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and hour of day, trips that end there against trips that start there.

    Each trip gives a row for either end; counts are aggregated before the
    shuffle and the zone names attached to the few rows that remain.
    """
    silver = trips.silver_yellow(spark, root)
    end = lambda zone, time, starts: F.struct(
        F.col(zone).cast("int").alias("location_id"), F.hour(time).alias("hour_of_day"), F.lit(starts).alias("starts")
    )
    ends = silver.select(F.explode(F.array(
        end("PULocationID", "tpep_pickup_datetime", True), end("DOLocationID", "tpep_dropoff_datetime", False)
    )).alias("e")).select("e.*").where("location_id IS NOT NULL")
    counts = ends.groupBy("location_id", "hour_of_day").agg(
        F.count_if("starts").alias("departures"), F.count_if(~F.col("starts")).alias("arrivals")
    )
    zones = trips.read(spark, root, "taxi_zones").select("location_id", "zone", "borough")
    return counts.join(zones, "location_id", "left").select(
        "location_id", "hour_of_day", "zone", "borough", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("surplus"),
    )


ZONE_HOURLY_BALANCE_SQL = f"""
WITH silver AS ({trips.SILVER_SQL}),
ends AS (
  SELECT PULocationID AS location_id, hour(tpep_pickup_datetime) AS hour_of_day, 1 AS d, 0 AS a FROM silver
  UNION ALL SELECT DOLocationID, hour(tpep_dropoff_datetime), 0, 1 FROM silver
)
SELECT location_id::INT, hour_of_day::INT, zone, borough, sum(d)::BIGINT, sum(a)::BIGINT, (sum(a) - sum(d))::BIGINT
FROM ends LEFT JOIN taxi_zones USING (location_id) WHERE location_id IS NOT NULL GROUP BY ALL
"""


def peak_under_way(silver: DataFrame, first: str, end: str) -> DataFrame:
    """Per date from ``first`` to before ``end``, the most trips under way at once, and since when.

    Starts and ends are netted per moment before the shuffle, so a day has at most
    one row for each of its moments. Trips that run past midnight come in as the net
    of all earlier days.
    """
    day = F.to_date("moment").alias("trip_date")
    moving = silver.where("tpep_pickup_datetime < tpep_dropoff_datetime")
    change = lambda time, by: F.struct(F.col(time).alias("moment"), F.lit(by).cast("bigint").alias("change"))
    changes = moving.select(F.explode(F.array(change("tpep_pickup_datetime", 1), change("tpep_dropoff_datetime", -1))).alias("e")).select("e.*")
    dates = F.sequence(F.lit(first).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    midnights = silver.sparkSession.range(1).select(F.explode(dates.cast("array<timestamp_ntz>")).alias("moment"), F.lit(0).cast("bigint").alias("change"))
    net = changes.unionByName(midnights).where(F.col("moment") < F.lit(end).cast("timestamp_ntz"))
    net = net.groupBy("moment").agg(F.sum("change").alias("change")).select(day, "moment", "change")
    earlier = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per date
    carried = net.groupBy("trip_date").agg(F.sum("change").alias("day_change"))
    carried = carried.select("trip_date", F.coalesce(F.sum("day_change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("trip_date").orderBy("moment"))
    running = net.withColumn("so_far", so_far).join(carried, "trip_date")
    return running.where(F.col("trip_date") >= F.lit(first).cast("date")).groupBy("trip_date").agg(
        F.max(F.col("carried") + F.col("so_far")).alias("peak_trips"),
        F.min_by("moment", F.struct(-F.col("so_far"), "moment")).alias("first_peak_at"),
    )


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """How many cabs each day of the study window needed at its busiest moment."""
    return peak_under_way(trips.silver_yellow(spark, root), trips.WINDOW_START[:10], trips.WINDOW_END[:10])


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH silver AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM ({trips.SILVER_SQL}) WHERE a < b),
changes AS (
  SELECT a AS t, 1 AS change FROM silver UNION ALL SELECT b, -1 FROM silver
  UNION ALL SELECT unnest(range(TIMESTAMP '{trips.WINDOW_START}', TIMESTAMP '{trips.WINDOW_END}', INTERVAL 1 DAY)), 0
),
running AS (SELECT t, sum(sum(change)) OVER (ORDER BY t) AS under_way FROM changes GROUP BY t)
SELECT t::DATE AS trip_date, max(under_way)::BIGINT AS peak_trips, arg_min(t, (-under_way, t)) AS first_peak_at
FROM running WHERE t < TIMESTAMP '{trips.WINDOW_END}' GROUP BY 1
"""


# ------------------------------------------------------------ report tables


def publish_reports(spark: SparkSession, silver_table: str, namespace: str) -> DataFrame:
    """Store both business answers as tables, computed from the stored silver table.

    The hourly report reads the May 2023 partition only. Returns both, stacked.
    """
    silver = tables.read_table(spark, silver_table)
    period = [F.col("pickup_year"), F.col("pickup_month")]
    average = lambda value: round_half_up(F.try_divide(F.sum(value), F.count(value)), 2).alias("avg_value")
    monthly = silver.groupBy(*period).agg(F.count("*").alias("trip_count"), average("total_amount"))
    may = silver.where("pickup_year = 2023 AND pickup_month = 5")
    hourly = may.groupBy(*period, "pickup_hour").agg(F.count("*").alias("trip_count"), average("passenger_count"))
    stacked = []
    for name, answer in (("monthly_total_average", monthly.withColumn("pickup_hour", F.lit(None).cast("int"))), ("may_hourly_passenger_average", hourly)):
        stored = tables.publish(answer, f"{namespace}.{name}")
        stacked.append(stored.select(F.lit(name).alias("report"), "pickup_year", "pickup_month", "pickup_hour", "trip_count", "avg_value"))
    return stacked[0].unionByName(stacked[1])


def report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build silver, publish both reports from the stored table and return them."""
    namespace = tables.fresh_namespace(spark, "reports")
    build_silver(trips.bronze_yellow(spark, root), f"{namespace}.silver_trips")
    return publish_reports(spark, f"{namespace}.silver_trips", namespace)


REPORT_TABLES_SQL = f"""
WITH silver AS ({trips.SILVER_SQL})
SELECT 'monthly_total_average' AS report, pickup_year, pickup_month, NULL::INT AS pickup_hour, count(*) AS trip_count,
       round(avg(total_amount), 2) AS avg_value FROM silver GROUP BY ALL
UNION ALL
SELECT 'may_hourly_passenger_average', pickup_year, pickup_month, pickup_hour, count(*), round(avg(passenger_count), 2)
FROM silver WHERE pickup_year = 2023 AND pickup_month = 5 GROUP BY ALL
"""
