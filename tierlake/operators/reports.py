"""Report operators: counts, averages, profiles and top-k lists.

Each returns a lazy DataFrame. Aggregations are planned as partial
aggregates in every map task followed by a small final merge, so a hot group
(one zone with a third of all trips, say) costs one row per task in the
shuffle, never a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import percent, percent_or_zero, round_half_up


def count_by(df: DataFrame, keys: Sequence[str], name: str = "trip_count", order: bool = True) -> DataFrame:
    """Rows per group of ``keys`` (NULL keys form their own group)."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out.orderBy(*keys) if order else out


def average_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    avg_name: str,
    count_name: str = "trip_count",
    scale: int | None = 2,
    order: bool = True,
) -> DataFrame:
    """Rows per group and the mean of ``value`` (NULLs ignored).

    The count includes rows whose value is NULL. With ``scale`` the mean is
    rounded half away from zero; the mean is NULL when every value is NULL.
    """
    mean = F.avg(F.col(value))
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        (round_half_up(mean, scale) if scale is not None else mean).alias(avg_name),
    )
    return out.orderBy(*keys) if order else out


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in each layer, their difference and the percent removed (0 if empty)."""
    tagged = bronze.select(F.lit(1).alias("_b"), F.lit(0).alias("_s")).unionByName(
        silver.select(F.lit(0).alias("_b"), F.lit(1).alias("_s"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("silver_rows"),
    )
    removed = F.col("bronze_rows") - F.col("silver_rows")
    return counts.select(
        "bronze_rows",
        "silver_rows",
        removed.alias("removed_rows"),
        percent_or_zero(removed, "bronze_rows").alias("removed_percent"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed summary per column: count, mean, sample stddev, min and max.

    One aggregate computes all statistics of all columns in a single pass;
    the one-row result is then reshaped to one row per column. Sample
    standard deviation is NULL below two values.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("value_count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*structs)))


def null_percentage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: per column, 100 * NULL rows / all rows; NULL on empty input."""
    total = F.count(F.lit(1))
    return df.agg(*[percent(F.count_if(F.col(c).isNull()), total).alias(c) for c in columns])


def value_frequencies(df: DataFrame, column: str, name: str = "trip_count") -> DataFrame:
    """Rows per distinct value of ``column``; NULL is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int = 10, name: str = "trip_count") -> DataFrame:
    """The ``k`` commonest values of ``column`` with a 1-based ``rank``.

    Ties go to the smaller value, NULL sorting after every value. The limit
    after a total order is planned as a per-task top-k and a merge of k rows
    per task, with no global sort.
    """
    counts = value_frequencies(df, column, name)
    top = counts.orderBy(F.col(name).desc(), F.col(column).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(name).desc(), F.col(column).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, name)


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: int = 64,
    tie_keys: Sequence[str] = (),
) -> DataFrame:
    """The first ``k`` rows of every group under a total ``order``, ranked.

    Runs in two rounds so no group is sorted in a single task: rows are first
    spread over ``spread`` buckets per group by a hash of ``tie_keys`` and the
    top ``k`` of every bucket survive; the final ranking then sees at most
    ``k * spread`` rows per group. The result is exact because every overall
    top-k row is in its bucket's top k.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tie_keys]), F.lit(spread)) if tie_keys else F.lit(0)
    staged = counts.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
    return ranked.drop("_bucket", "_r")


def share_within(
    df: DataFrame,
    keys: Sequence[str],
    within: Sequence[str],
    name: str = "trip_count",
    share: str = "share_percent",
    weight: str | None = None,
) -> DataFrame:
    """Rows per group of ``keys`` and their percent of the enclosing ``within`` group.

    With ``weight`` the rows are partial counts and their weights are summed
    instead. The totals of the enclosing groups are aggregated separately
    and joined back on ``within``; both sides are already small aggregates.
    """
    amount = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    counts = df.groupBy(*keys).agg(amount.alias(name))
    totals = counts.groupBy(*within).agg(F.sum(name).alias("_total"))
    totals = totals.select(*[F.col(c).alias(f"_w_{c}") for c in within], "_total")
    cond = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in within]
    joined = counts.join(totals, on=cond, how="inner")
    return joined.select(*keys, name, percent(F.col(name), "_total").alias(share))


def month_is(year: int, month: int, year_col: str = "pickup_year", month_col: str = "pickup_month", ts: str | None = None) -> Column:
    """Whether a row is of one year and month.

    With ``ts``, the time column those parts come from, the same month is
    also stated as a wall-clock range, which reaches a Parquet scan as a
    pushed filter and skips row groups outside the month.
    """
    cond = (F.col(year_col) == F.lit(year)) & (F.col(month_col) == F.lit(month))
    if ts is not None:
        start = f"{year:04d}-{month:02d}-01 00:00:00"
        end = f"{year + month // 12:04d}-{month % 12 + 1:02d}-01 00:00:00"
        c = F.col(ts)
        cond = cond & (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
    return cond


def in_period(df: DataFrame, year: int, month: int, year_col: str = "pickup_year", month_col: str = "pickup_month", ts: str | None = None) -> DataFrame:
    """Rows of one year and month (see :func:`month_is`).

    On a table partitioned by the year and month columns, one folder is read.
    """
    return df.where(month_is(year, month, year_col, month_col, ts))


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows under ascending ``order`` with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
