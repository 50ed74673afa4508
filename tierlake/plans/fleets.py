"""Both fleets together: yellow and green trips under one curation.

Green trips name their meter times ``lpep_*``; after curation they share the
yellow column names, rules and window, and carry a ``fleet`` label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.joins import checked_broadcast
from tierlake.operators import reports
from tierlake.plans import trips
from tierlake.plans.trips import SILVER_SQL, WINDOW_END, WINDOW_START


def combine_fleets(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of yellow and green trips stacked with a fleet label."""
    return trips.fleets(spark, root)


# Silver rows of the green fleet, in yellow column names.
GREEN_SILVER_SQL = f"""
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM (SELECT DISTINCT * FROM (
        SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
               lpep_pickup_datetime AS tpep_pickup_datetime,
               lpep_dropoff_datetime AS tpep_dropoff_datetime,
               TRY_CAST(TRUNC(passenger_count) AS INTEGER) AS passenger_count,
               total_amount, trip_distance,
               TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
               TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
               TRY_CAST(TRUNC(payment_type) AS INTEGER) AS payment_type
        FROM green_trips) c
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND tpep_dropoff_datetime >= tpep_pickup_datetime
        AND tpep_pickup_datetime >= TIMESTAMP '{WINDOW_START}'
        AND tpep_pickup_datetime < TIMESTAMP '{WINDOW_END}') s
"""

COMBINE_FLEETS_SQL = f"""
SELECT *, 'yellow' AS fleet FROM ({SILVER_SQL}) y
UNION ALL
SELECT *, 'green' AS fleet FROM ({GREEN_SILVER_SQL}) g
"""


def monthly_report_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean total per fleet, pickup year and month."""
    return reports.average_by(
        trips.fleets(spark, root), ["fleet", "pickup_year", "pickup_month"], "total_amount", "avg_total_amount"
    )


MONTHLY_REPORT_BY_FLEET_SQL = f"""
SELECT fleet, pickup_year, pickup_month, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_total_amount
FROM ({COMBINE_FLEETS_SQL}) f GROUP BY 1, 2, 3
"""


def cross_fleet_hourly(spark: SparkSession, root: str) -> DataFrame:
    """For May 2023, trips and mean passengers per pickup hour over both fleets."""
    may = reports.in_period(trips.fleets(spark, root), 2023, 5, ts="tpep_pickup_datetime")
    return reports.average_by(may, ["pickup_hour"], "passenger_count", "avg_passenger_count")


CROSS_FLEET_HOURLY_SQL = f"""
SELECT pickup_hour, COUNT(*) AS trip_count,
       CAST(ROUND(CAST(AVG(passenger_count) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_passenger_count
FROM ({COMBINE_FLEETS_SQL}) f WHERE pickup_year = 2023 AND pickup_month = 5 GROUP BY 1
"""


def fleet_zone_share(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup month and borough, each fleet's trips and share of the borough's trips.

    Both fleets are counted per (fleet, pickup zone, month) first; the zone
    lookup, broadcast after a size check, then maps those few aggregated
    rows to boroughs. Zones missing from the lookup give borough NULL.
    """
    per_zone = trips.fleets(spark, root).groupBy("fleet", "PULocationID", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("_n")
    )
    zones = checked_broadcast(trips.zones(spark, root).select("location_id", "borough"))
    joined = per_zone.join(zones, per_zone["PULocationID"] == zones["location_id"], "left")
    return reports.share_within(
        joined, ["pickup_year", "pickup_month", "borough", "fleet"], ["pickup_year", "pickup_month", "borough"],
        weight="_n",
    )


FLEET_ZONE_SHARE_SQL = f"""
SELECT pickup_year, pickup_month, z.borough, fleet, COUNT(*) AS trip_count,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY pickup_year, pickup_month, z.borough) AS share_percent
FROM ({COMBINE_FLEETS_SQL}) f LEFT JOIN taxi_zones z ON f.PULocationID = z.location_id
GROUP BY pickup_year, pickup_month, z.borough, fleet
"""
