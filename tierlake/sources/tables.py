"""Catalog tables: the sinks and table sources of the lakehouse layers.

Layers are stored as partitioned catalog tables. Writes replace the whole
table (schema included) or, for reloads, only the partitions a job names;
reads go through the catalog by name so that partition pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.session import shared_root


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def namespace_of(table: str) -> str | None:
    """The schema part of ``[catalog.]schema.table``, or None for a bare name."""
    parts = table.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def ensure_namespace(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the schema that ``table`` lives in if it does not exist yet."""
    ns = namespace_of(table)
    if ns is None:
        return
    ddl = f"CREATE SCHEMA IF NOT EXISTS {_quote(ns)}"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def fresh_namespace(spark: SparkSession, label: str = "tierlake") -> str:
    """Create a uniquely named schema whose files live in the shared folder.

    Catalogs kept in memory forget their tables when the session ends while
    the files stay behind; a fresh schema with its own location keeps one run
    from colliding with the leftovers of another.
    """
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_root(spark)}/{name}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def read_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, selecting ``columns`` by name when given.

    Partition columns of file tables move to the end of the stored schema, so
    a caller that needs a fixed order names it here.
    """
    df = spark.table(table)
    return df.select(*columns) if columns else df


def publish(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    balance_files: bool = True,
) -> DataFrame:
    """Replace ``table`` with the rows of ``df``, partitioned by ``partition_by``.

    The whole table is replaced, schema included: an overwrite with other
    columns takes the new schema instead of failing or merging. Before the
    write the rows are rebalanced on the partition columns so each table
    partition gets a few well-sized files instead of one file per task; AQE
    splits a partition value that is too large into several files.
    Returns the stored table read back with ``df``'s column order.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    out = df
    if balance_files and partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return read_table(spark, table, df.columns)


def _partition_spec(values: dict) -> str:
    parts = []
    for key, value in values.items():
        literal = f"'{value}'" if isinstance(value, str) else str(value)
        parts.append(f"`{key}` = {literal}")
    return ", ".join(parts)


def replace_partitions(
    df: DataFrame,
    table: str,
    drop_if_empty: Iterable[dict] = (),
) -> DataFrame:
    """Overwrite only the table partitions that ``df`` has rows for.

    Uses dynamic partition overwrite, scoped to this write: every other
    partition keeps its files. Partitions listed in ``drop_if_empty`` that
    receive no rows are dropped, so a partition whose rows all went away does
    not keep stale files. ``df`` must carry the table's columns; they are
    matched by name and written in the table's order.
    """
    spark = df.sparkSession
    stored = spark.table(table)
    ordered = df.select(*stored.columns)
    wanted, received = list(drop_if_empty), Observation("received")
    if wanted:  # counted by the write itself, as old files of emptied partitions stay until dropped
        matches = [reduce(and_, (F.col(key) == F.lit(value) for key, value in values.items())) for values in wanted]
        ordered = ordered.observe(received, *(F.count_if(match).alias(f"rows_{i}") for i, match in enumerate(matches)))
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key, None)
    spark.conf.set(mode_key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(mode_key)
        else:
            spark.conf.set(mode_key, previous)
    for i, values in enumerate(wanted):
        if not received.get.get(f"rows_{i}"):
            spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION ({_partition_spec(values)})")
    spark.catalog.refreshTable(table)
    return read_table(spark, table)


def table_partition_files(spark: SparkSession, table: str) -> DataFrame:
    """One row per data file of ``table`` with its size, listed by Spark.

    Used to check layouts (files per partition) without reading file contents.
    """
    files = spark.table(table).inputFiles()
    if not files:
        return spark.createDataFrame([], "path string, length bigint")
    return (
        spark.read.format("binaryFile")
        .load(list(files))
        .select("path", "length")
    )


def query(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run parameterised SQL; table names are passed as ``IDENTIFIER(:name)``."""
    return spark.sql(sql, args=args or None)
