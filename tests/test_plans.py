"""Physical plans: filters reach the scan, reports stay in the JVM, lookups are
broadcast after aggregation, and the quarantine never gathers copies."""

from __future__ import annotations

import contextlib
import io

from tierlake.plans import curation, layers, reports, trips


def optimized(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def executed(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    return optimized(df)


def test_time_rules_and_month_reach_the_parquet_scan(spark, small):
    plan = optimized(reports.may_hourly_passenger_average(spark, small))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01" in scan
    assert "LessThan(tpep_pickup_datetime,2023-06-01" in scan


def test_scan_reads_only_needed_columns(spark, small):
    plan = optimized(reports.monthly_total_average(spark, small))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "fare_amount" not in schema and "store_and_fwd_flag" not in schema


def test_reports_run_without_python_workers(spark, small):
    for fn in (reports.monthly_total_average, reports.profile_report, reports.borough_monthly_summary,
               reports.top_routes_by_month, curation.quality_audit):
        plan = optimized(fn(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan, fn.__name__


def test_zone_lookup_is_broadcast_after_aggregation(spark, small):
    plan = executed(reports.borough_monthly_summary(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    join_at = plan.index("BroadcastHashJoin") if "BroadcastHashJoin" in plan else plan.index("BroadcastExchange")
    assert "HashAggregate" in plan[join_at:]


def test_quarantine_counts_copies_without_sorting_or_joining(spark, small):
    plan = optimized(curation.rejected_rows(trips.curated_yellow(spark, small)))
    assert "HashAggregate" in plan and plan.count("Scan parquet") == 2  # the tree and its details
    assert not any(node in plan for node in ("SortAggregate", "Window", "Join"))


def test_corrections_read_only_touched_months(spark, small, monkeypatch):
    rebuilt = []
    monkeypatch.setattr(layers.tables, "replace_partitions", lambda rows, *_, **__: rebuilt.append(rows))
    bronze = trips.bronze_yellow(spark, small, stamp=False)
    march = bronze.where("tpep_pickup_datetime >= '2023-03-05' AND tpep_pickup_datetime < '2023-03-06'")
    layers.apply_corrections("silver.trips", bronze, march, march)
    scan = next(line for line in optimized(rebuilt[0]).splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-03-01" in scan and "LessThan(tpep_pickup_datetime,2023-04-01" in scan


def test_silver_dedup_is_one_shuffle_with_partial_aggregation(spark, small):
    plan = optimized(trips.silver_yellow(spark, small))
    assert plan.count("Arguments: hashpartitioning") == 1
    assert plan.count("HashAggregate") >= 2
