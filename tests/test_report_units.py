"""Report operators on small hand-built rows, including the odd ones.

Every row in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierlake.operators import models, reports

SCHEMA = "pickup_hour int, passenger_count int, total_amount double, payment_type int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_hour_mean_ignores_nulls_counts_zeros(spark):
    df = frame(spark, [(5, 2, 1.0, 1), (5, 0, 1.0, 1), (5, None, 1.0, 1), (6, None, 1.0, 1)])
    out = {r.pickup_hour: (r.trip_count, r.avg_passenger_count)
           for r in reports.average_by(df, ["pickup_hour"], "passenger_count", "avg_passenger_count").collect()}
    assert out == {5: (3, 1.0), 6: (1, None)}


def test_tie_rounds_away_from_zero(spark):
    df = frame(spark, [(1, 1, 1.25, 1), (1, 1, 1.26, 1), (2, 1, -1.25, 1), (2, 1, -1.26, 1)])
    out = {r.pickup_hour: r.avg for r in reports.average_by(df, ["pickup_hour"], "total_amount", "avg").collect()}
    assert out == {1: 1.26, 2: -1.26}


def test_empty_inputs(spark):
    empty = frame(spark, [])
    rec = reports.reconcile(empty, empty).collect()[0]
    assert (rec.bronze_rows, rec.silver_rows, rec.removed_rows, rec.removed_percent) == (0, 0, 0, 0.0)
    nulls = reports.null_percentage(empty, ["passenger_count", "total_amount"]).collect()[0]
    assert nulls.passenger_count is None and nulls.total_amount is None
    desc = {r.column_name: r for r in reports.describe(empty, ["total_amount"]).collect()}
    assert desc["total_amount"].value_count == 0 and desc["total_amount"].mean is None


def test_describe_single_value_has_no_stddev(spark):
    desc = reports.describe(frame(spark, [(1, 3, 2.5, 1)]), ["total_amount", "passenger_count"]).collect()
    assert all(r.stddev is None and r.value_count == 1 for r in desc)


def test_top_values_ties_and_null_last(spark):
    rows = [(1, 1, 1.0, p) for p in [3, 3, 1, 1, None, None, 2]]
    out = [(r.rank, r.payment_type, r.trip_count) for r in reports.top_values(frame(spark, rows), "payment_type", 3).collect()]
    assert out == [(1, 1, 2), (2, 3, 2), (3, None, 2)]


def test_top_k_per_group_matches_full_sort(spark):
    rows = [(g, k, (k * 7919) % 13) for g in range(3) for k in range(200)]
    counts = spark.createDataFrame(rows, "g int, k int, n int")
    order = [F.col("n").desc(), F.col("k").asc()]
    got = {(r.g, r.rank): r.k for r in reports.top_k_per_group(counts, ["g"], order, 5, spread=8, tie_keys=["k"]).collect()}
    for g in range(3):
        expected = sorted([(-n, k) for gg, k, n in rows if gg == g])[:5]
        assert [got[(g, i + 1)] for i in range(5)] == [k for _, k in expected]


def test_share_within_sums_to_hundred(spark):
    rows = [(h, 1, 1.0, p) for h in (1, 2) for p in (1, 1, 2, None)]
    out = reports.share_within(frame(spark, rows), ["pickup_hour", "payment_type"], ["pickup_hour"]).collect()
    totals = {}
    for r in out:
        totals[r.pickup_hour] = totals.get(r.pickup_hour, 0) + r.share_percent
    assert all(abs(v - 100.0) < 1e-9 for v in totals.values())


def test_least_squares_recovers_exact_line(spark):
    rows = [(float(3 + 2 * a - 0.5 * b), float(a), float(b)) for a in range(10) for b in range(7)]
    df = spark.createDataFrame(rows + [(None, 1.0, 2.0)], "y double, a double, b double")
    got = {r.term: r.coefficient for r in models.least_squares_2(df, "y", "a", "b").collect()}
    assert abs(got["intercept"] - 3) < 1e-9 and abs(got["a"] - 2) < 1e-9 and abs(got["b"] + 0.5) < 1e-9
    assert abs(got["r2"] - 1) < 1e-9


def test_seasonal_forecast_averages_same_hour_of_week(spark):
    base = dt.datetime(2023, 5, 1, 0, 0)
    rows = [(7, base + dt.timedelta(hours=h), 2) for h in range(0, 28 * 24, 24)]
    counts = spark.createDataFrame(rows, "zone int, hour_start timestamp_ntz, trips int")
    end = (base + dt.timedelta(days=28)).isoformat(sep=" ")
    out = {r.forecast_hour: r.expected_trips for r in models.seasonal_forecast(counts, "zone", "hour_start", "trips", end).collect()}
    assert len(out) == 168
    assert out[base + dt.timedelta(days=28)] == 2.0 and out[base + dt.timedelta(days=28, hours=1)] == 0.0


def test_durations_ignore_the_session_zone(spark):
    from tierlake.functions.columns import duration_minutes, instant_as_wallclock, plus_hours, wallclock_as_instant

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT * FROM VALUES "
            "(timestamp_ntz'2023-03-12 02:30:00', timestamp_ntz'2023-03-12 03:45:00.5'), "
            "(timestamp_ntz'2023-11-05 01:30:00', timestamp_ntz'2023-11-05 01:10:00') AS t(s, e)"
        )
        out = df.select(
            duration_minutes("s", "e").alias("m"),
            instant_as_wallclock(wallclock_as_instant("s")).alias("back"),
            plus_hours("s", 1).alias("later"),
            "s",
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [round(r.m, 6) for r in out] == [75.008333, -20.0]
    assert all(r.back == r.s for r in out)
    assert [r.later.hour for r in out] == [3, 2]
