"""Consumer reports over the silver trips.

Every public function takes a session and the folder of input tables and
returns a lazy DataFrame. With ``silver_table``, it reads the published silver
table of that name, and of it only the partitions and columns it needs; otherwise
the silver rows are derived from the landed yellow trips on the fly.

Each report has a ``*_SQL`` constant: the same result as one SQL statement,
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import duration_minutes, percent, round_half_up
from tierlake.functions.joins import checked_broadcast
from tierlake.operators import reports
from tierlake.plans import layers, trips
from tierlake.plans.trips import SILVER_SQL
from tierlake.sources import tables


# ------------------------------------------------------------ the two queries


def monthly_total_average(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Trips and mean total amount per pickup year and month (refunds included)."""
    return reports.average_by(
        trips.silver_trips(spark, root, silver_table), ["pickup_year", "pickup_month"], "total_amount", "avg_total_amount"
    )


MONTHLY_TOTAL_AVERAGE_SQL = f"""
SELECT pickup_year, pickup_month, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM ({SILVER_SQL}) s GROUP BY 1, 2 ORDER BY 1, 2
"""


def may_hourly_passenger_average(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """For May 2023, trips and mean passenger count per pickup hour."""
    may = reports.in_period(trips.silver_trips(spark, root, silver_table), 2023, 5, ts="tpep_pickup_datetime")
    return reports.average_by(may, ["pickup_hour"], "passenger_count", "avg_passenger_count")


MAY_HOURLY_PASSENGER_AVERAGE_SQL = f"""
SELECT pickup_hour, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(passenger_count) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_passenger_count
FROM ({SILVER_SQL}) s WHERE pickup_year = 2023 AND pickup_month = 5
GROUP BY 1 ORDER BY 1
"""


def hourly_profile_all_months(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """The hourly passenger report for every pickup year and month."""
    return reports.average_by(
        trips.silver_trips(spark, root, silver_table), ["pickup_year", "pickup_month", "pickup_hour"], "passenger_count", "avg_passenger_count"
    )


HOURLY_PROFILE_ALL_MONTHS_SQL = f"""
SELECT pickup_year, pickup_month, pickup_hour, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(passenger_count) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_passenger_count
FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


# ------------------------------------------------------------ profiles


def rows_per_period(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Silver trips per pickup year and month."""
    return reports.count_by(trips.silver_trips(spark, root, silver_table), ["pickup_year", "pickup_month"])


ROWS_PER_PERIOD_SQL = f"""
SELECT pickup_year, pickup_month, COUNT(*) AS trip_count
FROM ({SILVER_SQL}) s GROUP BY 1, 2 ORDER BY 1, 2
"""

DESCRIBED_COLUMNS = ["total_amount", "trip_distance", "passenger_count"]


def describe_numeric(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of total, distance and passengers."""
    return reports.describe(trips.silver_trips(spark, root, silver_table), DESCRIBED_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS value_count, AVG({c}) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS stddev,
       CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value
FROM ({SILVER_SQL}) s"""
    for c in DESCRIBED_COLUMNS
)


def null_percentage(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Percent of NULLs in each required silver column, in one row."""
    return reports.null_percentage(trips.silver_trips(spark, root, silver_table), trips.REQUIRED_COLUMNS)


NULL_PERCENTAGE_SQL = "SELECT " + ", ".join(
    f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / NULLIF(COUNT(*), 0) AS {c}" for c in trips.REQUIRED_COLUMNS
) + f" FROM ({SILVER_SQL}) s"


def payment_type_frequencies(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Silver trips per payment type, NULL a group of its own."""
    return reports.value_frequencies(trips.silver_trips(spark, root, silver_table), "payment_type")


PAYMENT_TYPE_FREQUENCIES_SQL = f"""
SELECT payment_type, COUNT(*) AS trip_count FROM ({SILVER_SQL}) s GROUP BY 1
"""


def top_payment_types(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """The ten commonest payment types, ties to the smaller type, NULL last."""
    return reports.top_values(trips.silver_trips(spark, root, silver_table), "payment_type", 10)


TOP_PAYMENT_TYPES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_count DESC, payment_type ASC NULLS LAST) AS INTEGER) AS rank,
       payment_type, trip_count
FROM (SELECT payment_type, COUNT(*) AS trip_count FROM ({SILVER_SQL}) s GROUP BY 1) g
ORDER BY trip_count DESC, payment_type ASC NULLS LAST LIMIT 10
"""

PREVIEW_ORDER = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "VendorID",
    "PULocationID",
    "DOLocationID",
    "total_amount",
    "trip_distance",
    "passenger_count",
    "payment_type",
]


def preview_rows(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """The first ten silver rows in a total order (NULLs first)."""
    return reports.preview(trips.silver_trips(spark, root, silver_table), PREVIEW_ORDER, 10)


PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({SILVER_SQL}) s
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in PREVIEW_ORDER)} LIMIT 10
"""


def period_filter(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Silver trips of May 2023, read from their partition of the stored table.

    Without ``silver_table``, the table is built first.
    """
    if silver_table is None:
        silver_table = f"{tables.fresh_namespace(spark, 'period')}.yellow_trips"
        layers.build_silver(trips.bronze_yellow(spark, root, stamp=False), silver_table)
    return reports.in_period(trips.silver_trips(spark, root, silver_table), 2023, 5)


PERIOD_FILTER_SQL = f"SELECT * FROM ({SILVER_SQL}) s WHERE pickup_year = 2023 AND pickup_month = 5"


def negative_total_retention(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Silver trips with a negative total: refunds survive curation unchanged."""
    return trips.silver_trips(spark, root, silver_table).where(F.col("total_amount") < 0)


NEGATIVE_TOTAL_RETENTION_SQL = f"SELECT * FROM ({SILVER_SQL}) s WHERE total_amount < 0"


def layer_reconciliation(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Bronze rows, silver rows, their difference and percent removed."""
    bronze = trips.landed_yellow(spark, root).select(F.lit(1).alias("one"))
    return reports.reconcile(bronze, trips.silver_trips(spark, root, silver_table))


LAYER_RECONCILIATION_SQL = f"""
SELECT b AS bronze_rows, s AS silver_rows, b - s AS removed_rows,
       COALESCE(100.0 * (b - s) / NULLIF(b, 0), 0.0) AS removed_percent
FROM (SELECT (SELECT COUNT(*) FROM yellow_trips) AS b, (SELECT COUNT(*) FROM ({SILVER_SQL}) s) AS s) t
"""


def profile_report(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Profile both layers in one long table of (section, item, statistic, value).

    Sections: volume and loss, rows per pickup month, numeric summaries,
    NULL percentages and the ten commonest payment types.
    """
    silver = trips.silver_trips(spark, root, silver_table)
    bronze = trips.landed_yellow(spark, root).select(F.lit(1).alias("one"))

    def long(df: DataFrame, section: str, item, statistic, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            statistic.cast("string").alias("statistic"),
            value.cast("double").alias("value"),
        )

    rec = reports.reconcile(bronze, silver)
    volume = rec.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("item"), F.col(name).cast("double").alias("value"))
                    for name in ["bronze_rows", "silver_rows", "removed_rows", "removed_percent"]
                ]
            )
        )
    )
    volume = long(volume, "volume", F.col("item"), F.lit("value"), F.col("value"))

    per_month = reports.count_by(silver, ["pickup_year", "pickup_month"], order=False)
    per_month = long(
        per_month,
        "rows_per_month",
        F.format_string("%04d-%02d", F.col("pickup_year"), F.col("pickup_month")),
        F.lit("count"),
        F.col("trip_count"),
    )

    desc = reports.describe(silver, DESCRIBED_COLUMNS)
    desc = desc.select(
        "column_name",
        F.inline(
            F.array(
                F.struct(F.lit("count").alias("s"), F.col("value_count").cast("double").alias("v")),
                F.struct(F.lit("mean").alias("s"), F.col("mean").alias("v")),
                F.struct(F.lit("stddev").alias("s"), F.col("stddev").alias("v")),
                F.struct(F.lit("min").alias("s"), F.col("min_value").alias("v")),
                F.struct(F.lit("max").alias("s"), F.col("max_value").alias("v")),
            )
        ),
    )
    desc = long(desc, "describe", F.col("column_name"), F.col("s"), F.col("v"))

    nulls = reports.null_percentage(silver, trips.REQUIRED_COLUMNS)
    nulls = nulls.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in trips.REQUIRED_COLUMNS]))
    )
    nulls = long(nulls, "null_percent", F.col("item"), F.lit("percent"), F.col("value"))

    top = reports.top_values(silver, "payment_type", 10)
    top = long(
        top,
        "top_payment_types",
        F.coalesce(F.col("payment_type").cast("string"), F.lit("NULL")),
        F.lit("count"),
        F.col("trip_count"),
    )
    return volume.unionByName(per_month).unionByName(desc).unionByName(nulls).unionByName(top)


# ------------------------------------------------------------ calendar reports


def daily_trip_counts(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Trips and mean total per pickup calendar date."""
    daily = trips.silver_trips(spark, root, silver_table).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    return reports.average_by(daily, ["pickup_date"], "total_amount", "avg_total_amount")


DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM ({SILVER_SQL}) s GROUP BY 1 ORDER BY 1
"""


def payment_mix_by_month(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Trips per payment type within each month and their share of the month."""
    keys = ["pickup_year", "pickup_month", "payment_type"]
    return reports.share_within(trips.silver_trips(spark, root, silver_table), keys, ["pickup_year", "pickup_month"])


PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT pickup_year, pickup_month, payment_type, trip_count,
       100.0 * trip_count / SUM(trip_count) OVER (PARTITION BY pickup_year, pickup_month) AS share_percent
FROM (SELECT pickup_year, pickup_month, payment_type, COUNT(*) AS trip_count
      FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3) g
"""


def refund_summary(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per month: refunds (negative totals), their summed amount and share."""
    neg = F.col("total_amount") < 0
    out = trips.silver_trips(spark, root, silver_table).groupBy("pickup_year", "pickup_month").agg(
        F.count_if(neg).alias("refund_count"),
        F.coalesce(F.sum(F.when(neg, F.col("total_amount"))), F.lit(0.0)).alias("refund_amount"),
        F.count(F.lit(1)).alias("_trips"),
    )
    return out.select(
        "pickup_year", "pickup_month", "refund_count", "refund_amount",
        percent("refund_count", "_trips").alias("refund_percent"),
    ).orderBy("pickup_year", "pickup_month")


REFUND_SUMMARY_SQL = f"""
SELECT pickup_year, pickup_month,
       COUNT(*) FILTER (WHERE total_amount < 0) AS refund_count,
       COALESCE(SUM(total_amount) FILTER (WHERE total_amount < 0), 0.0) AS refund_amount,
       100.0 * COUNT(*) FILTER (WHERE total_amount < 0) / COUNT(*) AS refund_percent
FROM ({SILVER_SQL}) s GROUP BY 1, 2 ORDER BY 1, 2
"""


def suspect_measure_counts(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per month, trips with measures the rules keep on purpose."""
    return trips.silver_trips(spark, root, silver_table).groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("tpep_dropoff_datetime") == F.col("tpep_pickup_datetime")).alias("zero_duration"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
    ).orderBy("pickup_year", "pickup_month")


SUSPECT_MEASURE_COUNTS_SQL = f"""
SELECT pickup_year, pickup_month, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       COUNT(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total
FROM ({SILVER_SQL}) s GROUP BY 1, 2 ORDER BY 1, 2
"""


def trip_duration_by_hour(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per pickup hour over all months: trips and mean duration in minutes."""
    df = trips.silver_trips(spark, root, silver_table).withColumn("_minutes", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return reports.average_by(df, ["pickup_hour"], "_minutes", "avg_duration_minutes", scale=None)


TRIP_DURATION_BY_HOUR_SQL = f"""
SELECT pickup_hour, COUNT(*) AS trip_count,
       AVG(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60.0) AS avg_duration_minutes
FROM ({SILVER_SQL}) s GROUP BY 1 ORDER BY 1
"""


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """The monthly average with the previous month's mean and the percent change.

    The window runs over the monthly aggregate, whose size is the number of
    months, not the number of trips.
    """
    monthly = monthly_total_average(spark, root)
    w = Window.orderBy("pickup_year", "pickup_month")
    prev = F.lag("avg_total_amount").over(w)
    out = monthly.withColumn("prev_avg_total_amount", prev)
    change = F.when(
        F.col("prev_avg_total_amount") != 0,
        round_half_up(percent(F.col("avg_total_amount") - F.col("prev_avg_total_amount"), "prev_avg_total_amount"), 2),
    )
    return out.withColumn("change_percent", change).orderBy("pickup_year", "pickup_month")


MONTH_OVER_MONTH_CHANGE_SQL = f"""
SELECT *, CASE WHEN prev_avg_total_amount <> 0 THEN
          CAST(ROUND(CAST(100.0 * (avg_total_amount - prev_avg_total_amount) / prev_avg_total_amount AS DECIMAL(38,10)), 2) AS DOUBLE)
          END AS change_percent
FROM (SELECT *, LAG(avg_total_amount) OVER (ORDER BY pickup_year, pickup_month) AS prev_avg_total_amount
      FROM ({MONTHLY_TOTAL_AVERAGE_SQL}) m) t
ORDER BY pickup_year, pickup_month
"""


def busiest_hour_per_month(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per month, every hour of day whose trip count is the month's maximum."""
    hourly = reports.count_by(trips.silver_trips(spark, root, silver_table), ["pickup_year", "pickup_month", "pickup_hour"], order=False)
    peak = hourly.groupBy("pickup_year", "pickup_month").agg(F.max("trip_count").alias("trip_count"))
    return hourly.join(peak, on=["pickup_year", "pickup_month", "trip_count"], how="left_semi").select(
        "pickup_year", "pickup_month", "pickup_hour", "trip_count"
    ).orderBy("pickup_year", "pickup_month", "pickup_hour")


BUSIEST_HOUR_PER_MONTH_SQL = f"""
SELECT pickup_year, pickup_month, pickup_hour, trip_count FROM (
  SELECT *, MAX(trip_count) OVER (PARTITION BY pickup_year, pickup_month) AS m
  FROM (SELECT pickup_year, pickup_month, pickup_hour, COUNT(*) AS trip_count
        FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3) g) t
WHERE trip_count = m
"""


def top_routes_by_month(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per month, the ten busiest pickup-to-dropoff zone pairs, ranked."""
    counts = reports.count_by(
        trips.silver_trips(spark, root, silver_table), ["pickup_year", "pickup_month", "PULocationID", "DOLocationID"], order=False
    )
    order = [F.col("trip_count").desc(), F.col("PULocationID").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last()]
    ranked = reports.top_k_per_group(
        counts, ["pickup_year", "pickup_month"], order, 10, tie_keys=["PULocationID", "DOLocationID"]
    )
    return ranked.select(
        "pickup_year", "pickup_month", "rank", "PULocationID", "DOLocationID", "trip_count"
    ).orderBy("pickup_year", "pickup_month", "rank")


TOP_ROUTES_BY_MONTH_SQL = f"""
SELECT pickup_year, pickup_month, rank, PULocationID, DOLocationID, trip_count FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY pickup_year, pickup_month
            ORDER BY trip_count DESC, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT pickup_year, pickup_month, PULocationID, DOLocationID, COUNT(*) AS trip_count
        FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3, 4) g) t
WHERE rank <= 10
"""


def vendor_monthly_summary(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per vendor and month: trips, summed total and mean total."""
    return trips.silver_trips(spark, root, silver_table).groupBy("VendorID", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_amount_sum"),
        round_half_up(F.avg("total_amount"), 2).alias("avg_total_amount"),
    ).orderBy("VendorID", "pickup_year", "pickup_month")


VENDOR_MONTHLY_SUMMARY_SQL = f"""
SELECT VendorID, pickup_year, pickup_month, COUNT(*) AS trip_count,
       SUM(total_amount) AS total_amount_sum,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM ({SILVER_SQL}) s GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------ zone reports
# Facts are aggregated to (zone, month) before meeting the zone lookup, so the
# join sees a few rows per zone instead of every trip, and a hot zone costs
# nothing extra. The lookup is broadcast only after its size is checked.


def _zone_month_totals(silver: DataFrame, zone_col: str, value: str) -> DataFrame:
    return silver.groupBy(zone_col, "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_cnt"),
    )


def borough_monthly_summary(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per pickup borough and month: trips and mean total (unknown zones: NULL borough)."""
    per_zone = _zone_month_totals(trips.silver_trips(spark, root, silver_table), "PULocationID", "total_amount")
    lookup = checked_broadcast(trips.zones(spark, root).select("location_id", "borough"))
    joined = per_zone.join(lookup, per_zone["PULocationID"] == lookup["location_id"], "left")
    return joined.groupBy("borough", "pickup_year", "pickup_month").agg(
        F.sum("_n").alias("trip_count"),
        round_half_up(F.try_divide(F.sum("_sum"), F.sum("_cnt")), 2).alias("avg_total_amount"),
    ).orderBy("borough", "pickup_year", "pickup_month")


BOROUGH_MONTHLY_SUMMARY_SQL = f"""
SELECT z.borough, pickup_year, pickup_month, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM ({SILVER_SQL}) s LEFT JOIN taxi_zones z ON s.PULocationID = z.location_id
GROUP BY 1, 2, 3
"""


def top_pickup_zones(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """The ten pickup zones with most trips, with zone and borough names."""
    top = reports.top_values(trips.silver_trips(spark, root, silver_table), "PULocationID", 10)
    lookup = checked_broadcast(trips.zones(spark, root).select("location_id", "zone", "borough"))
    joined = top.join(lookup, top["PULocationID"] == lookup["location_id"], "left")
    return joined.select("rank", "PULocationID", "zone", "borough", "trip_count").orderBy("rank")


TOP_PICKUP_ZONES_SQL = f"""
SELECT t.rank, t.PULocationID, z.zone, z.borough, t.trip_count FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_count DESC, PULocationID ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM (SELECT PULocationID, COUNT(*) AS trip_count FROM ({SILVER_SQL}) s GROUP BY 1) g
  ORDER BY trip_count DESC, PULocationID ASC NULLS LAST LIMIT 10) t
LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id ORDER BY t.rank
"""


def airport_trip_summary(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Per month: trips starting at an airport zone, their mean total and share."""
    per_zone = _zone_month_totals(trips.silver_trips(spark, root, silver_table), "PULocationID", "total_amount")
    airports = trips.zones(spark, root).where(F.col("service_zone").isin(*trips.AIRPORT_SERVICE_ZONES))
    airports = checked_broadcast(airports.select(F.col("location_id").alias("_airport_id")).distinct())
    joined = per_zone.join(airports, per_zone["PULocationID"] == airports["_airport_id"], "left")
    is_airport = F.col("_airport_id").isNotNull()
    out = joined.groupBy("pickup_year", "pickup_month").agg(
        F.coalesce(F.sum(F.when(is_airport, F.col("_n"))), F.lit(0)).cast("bigint").alias("airport_trips"),
        round_half_up(F.try_divide(F.sum(F.when(is_airport, F.col("_sum"))), F.sum(F.when(is_airport, F.col("_cnt")))), 2).alias("avg_total_amount"),
        F.sum("_n").alias("_all"),
    )
    return out.select(
        "pickup_year", "pickup_month", "airport_trips", "avg_total_amount",
        percent("airport_trips", "_all").alias("airport_percent"),
    ).orderBy("pickup_year", "pickup_month")


AIRPORT_TRIP_SUMMARY_SQL = f"""
SELECT pickup_year, pickup_month,
       COUNT(*) FILTER (WHERE a.location_id IS NOT NULL) AS airport_trips,
       CAST(ROUND(CAST(AVG(total_amount) FILTER (WHERE a.location_id IS NOT NULL) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount,
       100.0 * COUNT(*) FILTER (WHERE a.location_id IS NOT NULL) / COUNT(*) AS airport_percent
FROM ({SILVER_SQL}) s
LEFT JOIN (SELECT DISTINCT location_id FROM taxi_zones WHERE service_zone IN ('Airports', 'Outer Airport')) a
  ON s.PULocationID = a.location_id
GROUP BY 1, 2
"""


def zone_pair_matrix(spark: SparkSession, root: str, silver_table: str | None = None) -> DataFrame:
    """Borough-to-borough trips and mean distance per month."""
    silver = trips.silver_trips(spark, root, silver_table)
    pairs = silver.groupBy("PULocationID", "DOLocationID", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("trip_distance").alias("_sum"), F.count("trip_distance").alias("_cnt")
    )
    zones = checked_broadcast(trips.zones(spark, root).select("location_id", "borough"))
    pu = zones.select(F.col("location_id").alias("_pu_id"), F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("location_id").alias("_do_id"), F.col("borough").alias("dropoff_borough"))
    joined = pairs.join(pu, pairs["PULocationID"] == pu["_pu_id"], "left").join(
        do, pairs["DOLocationID"] == do["_do_id"], "left"
    )
    return joined.groupBy("pickup_year", "pickup_month", "pickup_borough", "dropoff_borough").agg(
        F.sum("_n").alias("trip_count"),
        F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("avg_trip_distance"),
    )


ZONE_PAIR_MATRIX_SQL = f"""
SELECT pickup_year, pickup_month, p.borough AS pickup_borough, d.borough AS dropoff_borough,
       COUNT(*) AS trip_count, AVG(trip_distance) AS avg_trip_distance
FROM ({SILVER_SQL}) s
LEFT JOIN taxi_zones p ON s.PULocationID = p.location_id
LEFT JOIN taxi_zones d ON s.DOLocationID = d.location_id
GROUP BY 1, 2, 3, 4
"""


PROFILE_REPORT_SQL = f"""
WITH s AS ({SILVER_SQL}),
     v AS (SELECT (SELECT COUNT(*) FROM yellow_trips) AS b, (SELECT COUNT(*) FROM s) AS a)
SELECT 'volume' AS section, 'bronze_rows' AS item, 'value' AS statistic, CAST(b AS DOUBLE) AS value FROM v
UNION ALL SELECT 'volume', 'silver_rows', 'value', CAST(a AS DOUBLE) FROM v
UNION ALL SELECT 'volume', 'removed_rows', 'value', CAST(b - a AS DOUBLE) FROM v
UNION ALL SELECT 'volume', 'removed_percent', 'value', COALESCE(100.0 * (b - a) / NULLIF(b, 0), 0.0) FROM v
UNION ALL SELECT 'rows_per_month', printf('%04d-%02d', pickup_year, pickup_month), 'count', CAST(COUNT(*) AS DOUBLE)
          FROM s GROUP BY pickup_year, pickup_month
UNION ALL {" UNION ALL ".join(
    f"SELECT 'describe', '{c}', u.statistic, u.value FROM (SELECT UNNEST(["
    f"{{'statistic': 'count', 'value': CAST(COUNT({c}) AS DOUBLE)}}, "
    f"{{'statistic': 'mean', 'value': AVG({c})}}, "
    f"{{'statistic': 'stddev', 'value': CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END}}, "
    f"{{'statistic': 'min', 'value': CAST(MIN({c}) AS DOUBLE)}}, "
    f"{{'statistic': 'max', 'value': CAST(MAX({c}) AS DOUBLE)}}], recursive := true) FROM s) u"
    for c in DESCRIBED_COLUMNS)}
UNION ALL {" UNION ALL ".join(
    f"SELECT 'null_percent', '{c}', 'percent', 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / NULLIF(COUNT(*), 0) FROM s"
    for c in trips.REQUIRED_COLUMNS)}
UNION ALL SELECT 'top_payment_types', COALESCE(CAST(payment_type AS VARCHAR), 'NULL'), 'count', CAST(n AS DOUBLE)
          FROM (SELECT payment_type, COUNT(*) AS n FROM s GROUP BY 1
                ORDER BY n DESC, payment_type ASC NULLS LAST LIMIT 10) t
"""
