"""Models fitted with Spark aggregates: least squares, seasonal forecasts,
group baselines for outliers and demand-profile clusters.

Fitting is expressed as aggregations (moments, counts) so the data is read
in one distributed pass; only model parameters, never rows, are small enough
to reach the driver, and most results stay DataFrames throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import micros_between, plus_hours


def least_squares_2(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x1``, ``x2`` with an intercept.

    One aggregate computes the means, variances and covariances with Spark's
    numerically stable (mergeable) moment aggregates; the normal equations
    of the centred problem are then solved in closed form as Column
    arithmetic. Returns rows (term, coefficient) for 'intercept', ``x1``,
    ``x2`` and 'r2', the coefficient of determination on the same rows.
    Rows with a NULL in any of the three columns are left out.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = rows.agg(
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"), F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    solved = m.select("*", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    r2 = F.try_divide(F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y"), F.col("syy"))
    return solved.select(
        F.inline(
            F.array(
                F.struct(F.lit("intercept").alias("term"), b0.alias("coefficient")),
                F.struct(F.lit(x1).alias("term"), F.col("b1").alias("coefficient")),
                F.struct(F.lit(x2).alias("term"), F.col("b2").alias("coefficient")),
                F.struct(F.lit("r2").alias("term"), r2.alias("coefficient")),
            )
        )
    )


def group_baseline(
    df: DataFrame,
    value: str,
    levels: Sequence[Sequence[str]],
    min_support: int = 20,
) -> DataFrame:
    """Attach the usual value of each row from the most specific group that
    has at least ``min_support`` values.

    ``levels`` lists nested key sets from most to least specific (each a
    subset of the one before); the last may be empty, meaning all rows. The
    data is aggregated once, at the finest level, into mergeable moments
    (count, sum, sum of squares); coarser levels are re-aggregated from that
    small table, each finest group picks the first level with enough
    support, and the choice is joined back to the rows in a single join.
    The statistics side has one row per finest group and AQE splits a skewed
    partition of the rows side, so a busy group does not end up in one task.
    Rows with a NULL key fall through to the coarser levels. Adds
    ``expected`` (mean), ``spread`` (sample standard deviation) and
    ``support`` (number of values).
    """
    finest = list(levels[0])
    x = F.col(value).cast("double")
    moments = df.groupBy(*finest).agg(
        F.count(x).alias("_n0"), F.sum(x).alias("_s0"), F.sum(x * x).alias("_q0")
    )
    table = moments
    for i, keys in enumerate(levels[1:], start=1):
        coarse = moments.groupBy(*keys).agg(
            F.sum("_n0").alias(f"_n{i}"), F.sum("_s0").alias(f"_s{i}"), F.sum("_q0").alias(f"_q{i}")
        )
        if keys:
            table = table.join(coarse, on=list(keys), how="left")
        else:
            overall = coarse.first()
            table = table.withColumns({c: F.lit(overall[c]) for c in coarse.columns})

    def stats(i):
        n, s, q = F.col(f"_n{i}"), F.col(f"_s{i}"), F.col(f"_q{i}")
        mean = F.try_divide(s, n)
        var = F.try_divide(q - s * s / n, n - F.lit(1))
        sd = F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
        return n, mean, sd

    picked_n, picked_mean, picked_sd = None, None, None
    for i in reversed(range(len(levels))):
        n, mean, sd = stats(i)
        if picked_n is None:
            picked_n, picked_mean, picked_sd = n, mean, sd
        else:
            enough = n >= F.lit(min_support)
            picked_n = F.when(enough, n).otherwise(picked_n)
            picked_mean = F.when(enough, mean).otherwise(picked_mean)
            picked_sd = F.when(enough, sd).otherwise(picked_sd)
    chosen = table.select(
        *finest, picked_mean.alias("expected"), picked_sd.alias("spread"), picked_n.alias("support")
    )
    joined = df.join(chosen, on=finest, how="left")
    fallback = ["expected", "spread", "support"]
    if not levels[-1]:
        n, mean, sd = stats(len(levels) - 1)
        last = table.select(
            mean.alias("expected"), sd.alias("spread"), n.alias("support")
        ).first()
        if last is not None:  # there are no groups without rows
            joined = joined.withColumns({c: F.coalesce(F.col(c), F.lit(last[c])) for c in fallback})
    return joined


def seasonal_forecast(
    counts: DataFrame,
    key: str,
    ts: str,
    value: str,
    end: str,
    weeks: int = 4,
) -> DataFrame:
    """Forecast the 168 hours after ``end`` per ``key`` as the mean of the
    same hour of the week over the last ``weeks`` weeks.

    ``counts`` holds hourly totals (``ts`` at the start of an hour, in
    wall-clock time); hours without a row count as zero, and every ``key`` of
    ``counts`` gets a forecast. ``end`` is the
    first hour after the data (text, wall-clock). Returns ``key``,
    ``forecast_hour`` and ``expected_trips``.
    """
    end_ts = F.lit(end).cast("timestamp_ntz")
    start_ts = end_ts - F.expr(f"INTERVAL {weeks * 7} DAYS")
    recent = counts.where((F.col(ts) >= start_ts) & (F.col(ts) < end_ts))
    hours_back = (micros_between(F.col(ts), end_ts) / F.lit(3_600_000_000)).cast("long")
    slot = F.pmod(F.lit(168) - F.pmod(hours_back, F.lit(168)), F.lit(168))
    per_slot = recent.groupBy(key, slot.alias("_slot")).agg((F.sum(value) / F.lit(float(weeks))).alias("expected_trips"))
    grid = counts.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_slot"))
    full = grid.join(per_slot, on=[key, "_slot"], how="left")
    when = plus_hours(end_ts, F.col("_slot"))
    return full.select(key, when.alias("forecast_hour"), F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips"))
