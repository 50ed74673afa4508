"""Conforming drifted columns: lossless casts, case-insensitive names, typed NULLs."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tierlake.operators import schema

TARGET = StructType([
    StructField("vendorid", IntegerType()),
    StructField("passenger_count", DoubleType()),
    StructField("payment_type", LongType()),
    StructField("flag", StringType()),
    StructField("airport_fee", DoubleType()),
])


def test_conform_casts_losslessly_or_to_null(spark):
    # Made up for the test: deliveries with drifted names and types, including odd values.
    rows = [
        (1.0, 2, "1", " n", 7),
        (2.5, 3, "x", "Y", 8),
        (float("nan"), None, "99999999999", None, 9),
        (3e10, 4, None, "N ", 10),
    ]
    df = spark.createDataFrame(rows, "VendorID double, Passenger_Count long, PAYMENT_TYPE string, flag string, extra long")
    out = schema.conform(df, TARGET)
    assert out.columns == [f.name for f in TARGET.fields]
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in TARGET.fields]
    got = out.collect()
    assert [r.vendorid for r in got] == [1, None, None, None]
    assert [r.passenger_count for r in got] == [2.0, 3.0, None, 4.0]
    assert [r.payment_type for r in got] == [1, None, 99999999999, None]
    assert [r.flag for r in got] == [" n", "Y", None, "N "]
    assert all(r.airport_fee is None for r in got)


def test_exact_match_wins_over_case_insensitive(spark):
    df = spark.createDataFrame([(1, 2)], "Flag int, flag int")
    field = schema.find_column(df, "flag")
    assert field.name == "flag"


def test_drift_rows_cover_every_kind(spark):
    df = spark.createDataFrame([], "VendorID long, passenger_count double, extra_fee double, file_year int")
    rows = schema.drift_rows("t", df.schema, TARGET, ignore=["file_year"])
    kinds = {(c, issue) for _, c, issue, _ in rows}
    assert ("vendorid", "case") in kinds and ("vendorid", "type") in kinds
    assert ("payment_type", "missing") in kinds and ("extra_fee", "extra") in kinds
    assert not any(c == "file_year" for _, c, _, _ in rows)


def test_project_truncates_counts(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (float("nan"),), (None,)], "passenger_count double")
    out = schema.project(df, [schema.Projected("passenger_count", "PASSENGER_COUNT", IntegerType())]).collect()
    assert [r.passenger_count for r in out] == [1, -1, None, None]


def test_require_names_all_missing(spark):
    df = spark.createDataFrame([], "a int")
    with pytest.raises(schema.MissingColumnsError) as err:
        schema.require(df, ["b", "A", "c"])
    assert err.value.missing == ["b", "c"]
