"""What conforming loses can be read back. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType, TimestampNTZType

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.operators import schema
from tierlake.plans import layers, trips
from tierlake.sources import tables

TARGET = StructType().add("id", IntegerType()).add("amount", DoubleType()).add("at", TimestampNTZType()).add("flag", StringType()).add("absent", IntegerType())


def round_trip(spark, tmp_path, frames):
    """Store conformed rows of several schemas together and restore each frame."""
    for df in frames:
        schema.conform(df, TARGET, keep=["file"], rescue=True).write.mode("append").parquet(f"{tmp_path}/t")
    stored = spark.read.parquet(f"{tmp_path}/t")
    sources = {s.json() for s in schema.source_schemas(stored)}
    assert sources == {df.schema.json() for df in frames}
    for df in frames:
        back = schema.restore(stored, df.schema, TARGET, keep=["file"])
        assert back.schema.simpleString() == df.schema.simpleString()
        assert sorted(map(repr, rows_of(back))) == sorted(map(repr, rows_of(df)))
    return stored


def test_every_lost_value_comes_back(spark, tmp_path):
    at = dt.datetime(2023, 3, 5, 1, 2, 3, 456789)
    texts = spark.createDataFrame([("7", "x 1", "1.50", "f"), ("seven", None, "2", "f"), (None, "é\n'", " 3", "f"), ("007", "", None, "f")], "ID string, `odd.'\"name` string, Amount string, file string")
    numbers = [(1.0, -0.0, at, True, 2**60, "g"), (1.5, math.nan, None, None, None, "g"), (math.nan, math.inf, at, False, 5, "g"), (-0.0, None, at, None, 0, "g"), (1e300, 2.0, at, None, 0, "g")] * 2
    doubles = spark.createDataFrame(numbers, "id double, amount double, AT timestamp_ntz, flag boolean, extra bigint, file string")
    stored = round_trip(spark, tmp_path, [texts, doubles])
    assert stored.where("id = 7 AND _rescued IS NULL").count() == 0  # its unknown column is kept
    assert stored.where("id = 1 AND file = 'g'").count() == 2


def test_familiar_rows_keep_nothing(spark, tmp_path):
    plain = spark.createDataFrame([(1, 2.0, "f"), (None, None, "f")], "id bigint, amount double, file string")
    assert round_trip(spark, tmp_path, [plain]).where("_rescued IS NOT NULL").count() == 0


def test_reissue_restored_from_bronze(spark, medium):
    restored = layers.restore_landed_rows(spark, medium)
    assert restored.dtypes == trips.read(spark, medium, "yellow_redelivery").dtypes
    assert_same_rows(rows_of(restored), duck_rows(layers.RESTORE_LANDED_ROWS_SQL, medium))


def test_restorable_rows_are_stored_without_a_shuffle(spark, small):
    table = f"{tables.fresh_namespace(spark, 'restorable')}.trips"
    stored = layers.build_restorable_bronze(spark, [trips.table_path(small, n) for n in ("yellow_trips", "yellow_redelivery")], table)
    files = tables.table_partition_files(spark, table).groupBy(F.regexp_extract("path", "month=([0-9]+)", 1)).count()
    assert dict(rows_of(files))["3"] == 2  # each file's rows are written where they were read
    assert len(schema.source_schemas(stored)) == 2
