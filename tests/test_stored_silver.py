"""Reports and commands that read the published silver table."""

from __future__ import annotations

import re

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.__main__ import main
from tierlake.plans import layers, reports, trips
from tierlake.sources import tables


@pytest.fixture(scope="module")
def silver(spark, small):
    table = f"{tables.fresh_namespace(spark, 'stored')}.silver"
    layers.build_silver(trips.bronze_yellow(spark, small, stamp=False), table)
    return table


def plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("report", [reports.period_filter, reports.may_hourly_passenger_average])
def test_reports_of_a_month_read_one_partition(spark, small, silver, report):
    df = report(spark, "", silver_table=silver)
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_month#\d+ = 5", plan(df))
    assert all("pickup_month=5" in f for f in reports.period_filter(spark, "", silver_table=silver).inputFiles())
    assert_same_rows(rows_of(df), duck_rows(getattr(reports, f"{report.__name__.upper()}_SQL"), small))


def test_period_filter_builds_its_table(spark, small):
    df = reports.period_filter(spark, small)
    assert "PartitionFilters: [isnotnull(pickup_year" in plan(df)
    assert_same_rows(rows_of(df), duck_rows(reports.PERIOD_FILTER_SQL, small))


def test_report_command_reads_a_table(spark, small, silver, tmp_path, capsys):
    assert main(["report", "monthly_total_average", "--silver", silver, "--output", f"{tmp_path}/out"]) == 0
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp_path}/out")), duck_rows(reports.MONTHLY_TOTAL_AVERAGE_SQL, small))
    assert main(["report", "row_count", "--silver", silver]) == 2
    assert main(["report", "no_such_report"]) == 2
    assert "doesn't read silver trips" in capsys.readouterr().err


def test_refresh_command_loads_drifted_files(spark, small, tmp_path):
    for month, name in ((2, "yellow_trips"), (3, "yellow_redelivery")):
        rows = trips.read(spark, small, name).where(f"file_month = {month}").drop(*trips.LANDED_LINEAGE)
        rows.write.parquet(f"{tmp_path}/fleet/year=2023/month={month:02d}")
    ns = tables.fresh_namespace(spark, "command")
    assert main(["refresh", "--landing", f"{tmp_path}/fleet", "--bronze", f"{ns}.bronze", "--silver", f"{ns}.silver"]) == 0
    columns = ", ".join(trips.CURATED_COLUMNS)
    landed = f"(SELECT {columns} FROM yellow_trips WHERE file_month = 2 UNION ALL SELECT {columns} FROM yellow_redelivery) yellow_trips"
    stored = spark.table(f"{ns}.silver").select(*trips.SILVER_COLUMNS)
    assert_same_rows(rows_of(stored), duck_rows(trips.SILVER_SQL.replace("FROM yellow_trips", f"FROM {landed}"), small))
