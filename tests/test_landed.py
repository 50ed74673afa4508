"""Landed-row queries against SQL statements of the same result, plus schema-only reports."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.operators.schema import MissingColumnsError
from tierlake.plans import landed

NAMES = [
    name
    for name in dir(landed)
    if hasattr(landed, name.upper() + "_SQL") and callable(getattr(landed, name))
]


@pytest.mark.parametrize("name", NAMES)
def test_landed_query_matches_sql_statement(spark, medium, name):
    df = getattr(landed, name)(spark, medium)
    expected = duck_rows(getattr(landed, name.upper() + "_SQL"), medium)
    assert_same_rows(rows_of(df), expected)


def test_drift_report_finds_each_kind_of_drift(spark, small):
    rows = {(r.table_name, r.column_name, r.issue): r.source_type
            for r in landed.landing_schema_drift_report(spark, small).collect()}
    assert rows[("yellow_redelivery", "airport_fee", "case")] == "double"
    assert rows[("yellow_redelivery", "passenger_count", "type")] == "bigint"
    assert rows[("yellow_redelivery", "cbd_congestion_fee", "extra")] == "double"
    assert rows[("yellow_trips", "vendorid", "case")] == "bigint"
    assert rows[("yellow_trips", "vendorid", "type")] == "bigint"
    assert rows[("green_trips", "tpep_pickup_datetime", "missing")] is None
    assert ("yellow_trips", "file_year", "extra") not in rows


def test_required_columns_reported_and_raised(spark, small):
    rows = {(r.table_name, r.missing_column) for r in landed.required_columns_check(spark, small).collect()}
    assert rows == {("green_trips", "tpep_pickup_datetime"), ("green_trips", "tpep_dropoff_datetime")}
    with pytest.raises(MissingColumnsError) as err:
        landed.check_required(spark, small)
    assert "tpep_pickup_datetime" in str(err.value) and "tpep_dropoff_datetime" in str(err.value)


def test_conformed_redelivery_types(spark, small):
    df = landed.conform_trip_schema(spark, small)
    types = dict(df.dtypes)
    assert types["vendorid"] == "int" and types["passenger_count"] == "double"
    assert types["payment_type"] == "bigint" and "cbd_congestion_fee" not in types
