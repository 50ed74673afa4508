"""Data-quality rules: named row predicates, cleaning, auditing and quarantine.

A rule is a name and a boolean Column that is true for rows that pass. A row
whose predicate is NULL (a comparison with a NULL time, say) fails, as SQL's
``WHERE`` treats it. Cleaning removes repeated rows over the given columns
and keeps rows passing every rule. All rules are Column expressions, so
Catalyst pushes them through the de-duplication down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import percent_or_zero, wallclock


@dataclass(frozen=True)
class Rule:
    """A named row predicate; ``check`` is true for rows that pass."""

    name: str
    check: Column

    def passes(self) -> Column:
        """True when the row passes; NULL predicates count as failures."""
        return F.coalesce(self.check, F.lit(False))


def not_null(name: str, *columns: str) -> Rule:
    """Pass rows where every one of ``columns`` is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return Rule(name, cond)


def ordered(name: str, start: str, end: str) -> Rule:
    """Pass rows where ``end >= start``; equal values pass, NULLs fail."""
    return Rule(name, F.col(end) >= F.col(start))


def in_range(name: str, column: str, low: str, high: str) -> Rule:
    """Pass rows with ``low <= column < high`` (wall-clock bounds, upper excluded)."""
    c = F.col(column)
    return Rule(name, (c >= wallclock(low)) & (c < wallclock(high)))


def all_pass(rules: Sequence[Rule]) -> Column:
    """Conjunction of the raw predicates, for ``where``.

    ``where`` already drops rows whose predicate is NULL, and the bare
    comparisons (unlike a ``coalesce`` around them) reach the Parquet scan as
    pushed filters.
    """
    cond = None
    for r in rules:
        cond = r.check if cond is None else cond & r.check
    return cond if cond is not None else F.lit(True)


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, in order; NULL when it passes all."""
    expr = None
    for r in reversed(rules):
        expr = F.when(~r.passes(), F.lit(r.name)) if expr is None else F.when(~r.passes(), F.lit(r.name)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows passing every rule, repeats kept."""
    return df.where(all_pass(rules))


def dedup(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct value of ``columns`` (all columns by default).

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0. Spark plans this as
    a partial aggregate before the shuffle, so a value repeated very often is
    collapsed in every map task and cannot overload one reducer.
    """
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def clean(df: DataFrame, rules: Sequence[Rule], key: Sequence[str] | None = None) -> DataFrame:
    """Remove repeats over ``key`` (all columns by default), then apply ``rules``.

    The filter is written after the de-duplication, as the rules define it;
    because every rule reads only key columns, Catalyst moves it below the
    shuffle and into the scan.
    """
    return apply_rules(dedup(df, key), rules)


def audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` and unrounded ``removed_percent``.

    Both inputs are tagged and counted in one global aggregate (partial sums
    per task, one tiny final merge); the percentage is 0 on an empty input.
    """
    tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return counts.select(
        "rows_before",
        "rows_after",
        percent_or_zero(F.col("rows_before") - F.col("rows_after"), "rows_before").alias("removed_percent"),
    )


def failure_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str], total: str = "rows_in") -> DataFrame:
    """Per group of ``by``: all rows and, per rule, rows whose first failure it is."""
    reason = first_failure(rules)
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(reason == F.lit(r.name)).alias(r.name) for r in rules]
    return df.groupBy(*by).agg(*aggs)


# Copies of one repeated row that a task writes at a time.
COPIES_PER_TASK = 1_000_000


def count_outcomes(df: DataFrame, rules: Sequence[Rule], key: Sequence[str]) -> DataFrame:
    """Each distinct ``key`` tuple once, with its ``copies`` and the first rule it
    fails as ``reason`` (NULL when it passes all). The rules read only ``key``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).withColumn("reason", first_failure(rules))


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Every row as many times as its column ``copies`` says, without that column.

    Copies are written in chunks that are dealt out to all tasks, so one row with
    a very large number of copies doesn't keep a single task busy.
    """
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / COPIES_PER_TASK).cast("long"))
    dealt = df.where(F.col(copies) > 0).withColumn("_chunk", F.explode(chunks)).repartition(*df.columns, "_chunk")
    size = F.least(F.lit(COPIES_PER_TASK), F.col(copies) - F.col("_chunk") * COPIES_PER_TASK).cast("int")
    return dealt.select(*[c for c in df.columns if c != copies], F.explode(F.array_repeat(F.lit(True), size)).alias("_copy")).drop("_copy")


def split_outcomes(
    df: DataFrame,
    rules: Sequence[Rule],
    key: Sequence[str],
    kept: str | None = "kept",
    repeat: str = "repeat",
    column: str = "outcome",
) -> DataFrame:
    """Label every row: the first rule it fails, else ``kept`` for one copy of
    each distinct ``key`` tuple and ``repeat`` for the other copies.

    Returns ``key`` and the label. Copies are equal in every returned column, so
    only their number matters: it comes from an aggregate with partial counts,
    and the copies are written out again afterwards. With ``kept=None`` the kept
    copies are left out, which gives exactly the rows that cleaning removes.
    """
    counted = count_outcomes(df, rules, key)
    passes = F.col("reason").isNull()
    removed = counted.select(
        *key,
        F.coalesce("reason", F.lit(repeat)).alias(column),
        (F.col("copies") - passes.cast("int")).alias("_copies"),
    )
    rows = repeat_rows(removed, "_copies")
    return rows if kept is None else rows.unionByName(counted.where(passes).select(*key, F.lit(kept).alias(column)))
