"""Hot keys: one repeated trip holding a third of the rows and one zone holding
most pickups give the same answers as a direct computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tierlake.operators import quality, reports
from tierlake.plans import trips

SCHEMA = (
    "vendorid long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, total_amount double, trip_distance double, pulocationid long, "
    "dolocationid long, payment_type long"
)


@pytest.fixture(scope="module")
def skewed(spark):
    # Made up for the test: 3000 copies of one trip among 9000 rows, zone 132 hot.
    rng = random.Random(7)
    hot = (1, dt.datetime(2023, 2, 3, 4, 5), dt.datetime(2023, 2, 3, 4, 25), 1.0, 20.0, 3.0, 132, 48, 1)
    rows = [hot] * 3000
    for i in range(6000):
        t = dt.datetime(2023, 1 + i % 5, 1 + i % 28, i % 24, i % 60)
        pu = 132 if rng.random() < 0.6 else rng.randint(1, 265)
        rows.append((1 + i % 2, t, t + dt.timedelta(minutes=rng.randint(-2, 40)), float(i % 4),
                     round(rng.uniform(-10, 90), 2), float(i % 9), pu, rng.randint(1, 265), 1 + i % 4))
    rows += rows[3000:3200]
    numbered = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(numbered, "row_no long, " + SCHEMA).repartition(12)


def test_silver_counts_match_pandas(spark, skewed):
    silver = trips.silver_rows(skewed).toPandas()
    curated = trips.curate(skewed).toPandas()
    ok = curated.dropna(subset=["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    ok = ok[(ok.tpep_dropoff_datetime >= ok.tpep_pickup_datetime)
            & (ok.tpep_pickup_datetime >= "2023-01-01") & (ok.tpep_pickup_datetime < "2023-06-01")]
    assert len(silver) == len(ok.drop_duplicates())


def test_quarantine_of_hot_copies(spark, skewed):
    out = quality.split_outcomes(trips.curate(skewed), trips.rules(), trips.CURATED_COLUMNS, kept=None)
    counts = {r.outcome: r["count"] for r in out.groupBy("outcome").count().collect()}
    silver = trips.silver_rows(skewed).count()
    assert sum(counts.values()) + silver == skewed.count()
    assert counts["repeat"] >= 2999


def test_top_routes_and_zone_lookup_under_skew(spark, skewed):
    silver = trips.silver_rows(skewed)
    pdf = silver.toPandas()
    counts = reports.count_by(silver, ["pickup_year", "pickup_month", "PULocationID", "DOLocationID"], order=False)
    order = [F.col("trip_count").desc(), F.col("PULocationID").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last()]
    got = reports.top_k_per_group(counts, ["pickup_year", "pickup_month"], order, 3, spread=4,
                                  tie_keys=["PULocationID", "DOLocationID"]).collect()
    grouped = pdf.groupby(["pickup_year", "pickup_month", "PULocationID", "DOLocationID"]).size().rename("n").reset_index()
    for (y, m), g in grouped.groupby(["pickup_year", "pickup_month"]):
        best = g.sort_values(["n", "PULocationID", "DOLocationID"], ascending=[False, True, True]).head(3)
        mine = sorted((r.rank, r.PULocationID, r.DOLocationID, r.trip_count) for r in got
                      if (r.pickup_year, r.pickup_month) == (y, m))
        assert [(a, b, c) for _, a, b, c in mine] == list(zip(best.PULocationID, best.DOLocationID, best.n))
    top = reports.top_values(silver, "PULocationID", 1).collect()[0]
    assert top.PULocationID == 132 and top.trip_count == int((pdf.PULocationID == 132).sum())
