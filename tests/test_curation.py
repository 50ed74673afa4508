"""Curation steps: comparisons with SQL statements of the same result, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.operators import quality
from tierlake.plans import curation, trips

NAMES = [
    name
    for name in dir(curation)
    if hasattr(curation, name.upper() + "_SQL") and callable(getattr(curation, name))
]


@pytest.mark.parametrize("name", NAMES)
def test_curation_matches_sql_statement(spark, medium, name):
    df = getattr(curation, name)(spark, medium)
    expected = duck_rows(getattr(curation, name.upper() + "_SQL"), medium)
    assert_same_rows(rows_of(df), expected)


def test_rejected_plus_silver_equals_curated(spark, small):
    rejected = curation.rejected_rows_with_reason(spark, small).count()
    silver = trips.silver_yellow(spark, small).count()
    curated = trips.curated_yellow(spark, small).count()
    assert rejected + silver == curated


BRONZE_SCHEMA = (
    "vendorid long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, total_amount double, trip_distance double, pulocationid long, "
    "dolocationid long, payment_type long, tip_amount double, _source_file string"
)


def T(text):
    return dt.datetime.fromisoformat(text) if text else None


def bronze(spark, rows):
    """Bronze-like rows: (pickup, dropoff) pairs plus optional overrides.

    The trips built here are made up for the tests.
    """
    data = []
    for r in rows:
        base = dict(
            vendorid=1, tpep_pickup_datetime=None, tpep_dropoff_datetime=None, passenger_count=1.0,
            total_amount=10.0, trip_distance=1.0, pulocationid=100, dolocationid=200, payment_type=1,
            tip_amount=0.0, _source_file="a.parquet",
        )
        base.update(r)
        base["tpep_pickup_datetime"] = T(base["tpep_pickup_datetime"])
        base["tpep_dropoff_datetime"] = T(base["tpep_dropoff_datetime"])
        data.append(Row(**base))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def silver_of(spark, rows):
    return trips.silver_rows(bronze(spark, rows)).collect()


# Made-up trips, told apart by their distance: pickup, dropoff, and whether the rules keep them.
TIMED = [
    ("2023-02-11 19:02", "2023-02-11 19:41", True),
    ("2023-02-11 19:02", None, False),
    (None, "2023-02-11 19:41", False),
    (None, None, False),
    ("2023-04-02 06:00", "2023-04-02 06:00", True),
    ("2023-04-02 06:00", "2023-04-02 05:59", False),
    ("2023-04-02 06:00", "2023-04-09 23:10", True),
    ("2022-12-31 23:59", "2023-01-01 00:20", False),
    ("2023-01-01 00:00", "2023-01-01 00:00", True),
    ("2023-05-31 23:58", "2023-06-02 01:00", True),
    ("2023-06-01 00:00", "2023-06-01 00:00", False),
    ("2029-03-05 12:00", "2029-03-05 12:30", False),
]


def test_time_rules(spark):
    rows = [{"tpep_pickup_datetime": up, "tpep_dropoff_datetime": off, "trip_distance": float(i)} for i, (up, off, _) in enumerate(TIMED)]
    kept = {int(r.trip_distance) for r in silver_of(spark, rows)}
    assert kept == {i for i, (_, _, stays) in enumerate(TIMED) if stays}


def test_odd_measures_stay(spark):
    totals = [-310.75, -0.01, 0.0, None, 1e6]
    when = {"tpep_pickup_datetime": "2023-02-28 22:15", "tpep_dropoff_datetime": "2023-03-01 00:05"}
    out = silver_of(spark, [when | {"total_amount": t, "passenger_count": 0.0, "trip_distance": -1.0} for t in totals])
    assert sorted(str(r.total_amount) for r in out) == sorted(map(str, totals))


def test_calendar_parts_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The second pickup lies in the hour that this zone's clocks skip.
        out = silver_of(spark, [
            {"tpep_pickup_datetime": "2023-01-31 23:05", "tpep_dropoff_datetime": "2023-02-01 00:10"},
            {"tpep_pickup_datetime": "2023-03-12 02:20", "tpep_dropoff_datetime": "2023-03-12 04:00"},
        ])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted((r.pickup_year, r.pickup_month, r.pickup_hour) for r in out) == [(2023, 1, 23), (2023, 3, 2)]


def test_repeats_collapse_over_the_nine_columns(spark):
    out = silver_of(spark, [
        {"tpep_pickup_datetime": "2023-04-01 10:00", "tpep_dropoff_datetime": "2023-04-01 10:20", "passenger_count": None},
        {"tpep_pickup_datetime": "2023-04-01 10:00", "tpep_dropoff_datetime": "2023-04-01 10:20", "passenger_count": None},
        {"tpep_pickup_datetime": "2023-04-02 10:00", "tpep_dropoff_datetime": "2023-04-02 10:20", "tip_amount": 1.0},
        {"tpep_pickup_datetime": "2023-04-02 10:00", "tpep_dropoff_datetime": "2023-04-02 10:20", "_source_file": "b"},
    ])
    assert len(out) == 2


def test_passenger_count_truncates_and_nan_is_null(spark):
    out = silver_of(spark, [
        {"tpep_pickup_datetime": "2023-04-01 10:00", "tpep_dropoff_datetime": "2023-04-01 10:20", "passenger_count": 1.9},
        {"tpep_pickup_datetime": "2023-04-01 11:00", "tpep_dropoff_datetime": "2023-04-01 11:20", "passenger_count": float("nan")},
    ])
    assert sorted((r.passenger_count is None, r.passenger_count) for r in out) == [(False, 1), (True, None)]


def test_missing_required_columns_named_at_once(spark):
    df = bronze(spark, []).drop("vendorid", "total_amount")
    with pytest.raises(ValueError) as err:
        trips.curate(df)
    assert "VendorID" in str(err.value) and "total_amount" in str(err.value)


def test_cleaning_is_idempotent(spark, small):
    once = trips.clean(trips.curated_yellow(spark, small))
    twice = trips.clean(once)
    assert sorted(rows_of(once), key=str) == sorted(rows_of(twice), key=str)


def test_audit_on_empty_input(spark):
    empty = bronze(spark, [])
    row = quality.audit(empty, empty).collect()[0]
    assert (row.rows_before, row.rows_after, row.removed_percent) == (0, 0, 0.0)


def test_split_outcomes_counts(spark):
    # Three copies of one valid trip, two of an invalid one, one unique valid trip.
    rows = (
        [{"tpep_pickup_datetime": "2023-04-01 10:00", "tpep_dropoff_datetime": "2023-04-01 10:20"}] * 3
        + [{"tpep_pickup_datetime": "2023-04-01 10:00", "tpep_dropoff_datetime": "2023-04-01 09:20"}] * 2
        + [{"tpep_pickup_datetime": "2023-04-03 10:00", "tpep_dropoff_datetime": "2023-04-03 10:20"}]
    )
    curated = trips.curate(bronze(spark, rows))
    out = quality.split_outcomes(curated, trips.rules(), trips.CURATED_COLUMNS).collect()
    outcomes = sorted(r.outcome for r in out)
    assert outcomes == ["kept", "kept", "repeat", "repeat", "reversed", "reversed"]
    removed = quality.split_outcomes(curated, trips.rules(), trips.CURATED_COLUMNS, kept=None).collect()
    assert sorted(r.outcome for r in removed) == ["repeat", "repeat", "reversed", "reversed"]


def test_copies_are_written_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_PER_TASK", 7)
    counts = {"a": 0, "b": 1, "c": 7, "d": 8, "e": 50, None: 3}
    out = quality.repeat_rows(spark.createDataFrame(list(counts.items()), "name string, copies long"), "copies")
    assert out.columns == ["name"]
    assert {r["name"]: r["count"] for r in out.groupBy("name").count().collect()} == {k: n for k, n in counts.items() if n}


def test_cleaning_reports_its_audit(spark, small, caplog):
    with caplog.at_level("INFO", logger=curation.__name__):
        kept = curation.quality_clean(spark, small).count()
    before = trips.curated_yellow(spark, small).count()
    assert f"'rows_before': {before}, 'rows_after': {kept}" in caplog.text


def test_discard_audit_history_is_kept_and_used(spark):
    from tierlake.sources import tables

    # Made up for the test: two loads, the second with a much worse period.
    def load(rows):
        data = [
            {"tpep_pickup_datetime": "2023-0%d-05 10:00" % m, "tpep_dropoff_datetime": ("2023-0%d-05 09:00" if bad else "2023-0%d-05 10:30") % m}
            for m, bad in rows
        ]
        df = bronze(spark, data)
        months = F.month(F.col("tpep_pickup_datetime"))
        return trips.curate(df.withColumn("file_year", F.lit(2023)).withColumn("file_month", months),
                            keep=["file_year", "file_month"])

    table = f"{tables.fresh_namespace(spark, 'audit_test')}.discard_audit"
    first = curation.audit_discard_rates(load([(1, False)] * 9 + [(1, True)] + [(2, False)] * 9 + [(2, True)]), table)
    assert [r.flagged for r in first.collect()] == [False, False]
    second = curation.audit_discard_rates(load([(3, True)] * 5 + [(3, False)] * 5), table)
    rows = second.collect()
    assert [(r.file_month, r.flagged) for r in rows] == [(3, True)]
    assert spark.table(table).count() == 3
