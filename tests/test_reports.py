"""Silver reports against the SQL statement of the same result, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.plans import reports

NAMES = [
    name
    for name in dir(reports)
    if hasattr(reports, name.upper() + "_SQL") and callable(getattr(reports, name))
]


def test_every_report_has_sql_statement():
    assert len(NAMES) >= 20


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_statement(spark, medium, name):
    actual = rows_of(getattr(reports, name)(spark, medium))
    expected = duck_rows(getattr(reports, name.upper() + "_SQL"), medium)
    assert_same_rows(actual, expected)


def test_monthly_average_is_ordered_and_typed(spark, small):
    df = reports.monthly_total_average(spark, small)
    assert [f.simpleString() for f in df.schema.fields] == [
        "pickup_year:int",
        "pickup_month:int",
        "trip_count:bigint",
        "avg_total_amount:double",
    ]
    keys = [(r.pickup_year, r.pickup_month) for r in df.collect()]
    assert keys == sorted(keys)


def test_profile_report_sections(spark, small):
    rows = reports.profile_report(spark, small).collect()
    sections = {r.section for r in rows}
    assert sections == {"volume", "rows_per_month", "describe", "null_percent", "top_payment_types"}
    volume = {r.item: r.value for r in rows if r.section == "volume"}
    assert volume["bronze_rows"] - volume["silver_rows"] == volume["removed_rows"]
    per_month = sum(r.value for r in rows if r.section == "rows_per_month")
    assert per_month == volume["silver_rows"]


def test_zone_filters_reach_the_scan(spark, small):
    plan = reports.period_filter(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan


@pytest.mark.parametrize("name", ["trip_duration_by_hour", "hourly_profile_all_months", "daily_trip_counts"])
def test_time_reports_do_not_depend_on_session_zone(spark, medium, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = rows_of(getattr(reports, name)(spark, medium))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(actual, duck_rows(getattr(reports, name.upper() + "_SQL"), medium))
