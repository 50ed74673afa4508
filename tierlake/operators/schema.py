"""Schema operators: conform drifting deliveries to one fixed schema.

All functions are lazy ``DataFrame -> DataFrame`` transformations (or checks
on ``df.schema`` that run no job). Column names are matched ignoring case,
because publishers change the case of names between deliveries.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tierlake.functions.columns import exact_cast, truncating_cast


def find_column(df_or_schema: DataFrame | StructType, name: str) -> StructField | None:
    """The field whose name equals ``name`` ignoring case, if any.

    An exact-case match wins when a file carries two spellings of one name.
    """
    schema = df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
    exact = [f for f in schema.fields if f.name == name]
    if exact:
        return exact[0]
    folded = [f for f in schema.fields if f.name.lower() == name.lower()]
    return folded[0] if folded else None


def _source(field: StructField) -> Column:
    return F.col(f"`{field.name}`")


def conform_columns(df: DataFrame, schema: StructType) -> list[Column]:
    """Expressions giving ``schema``'s columns, in order, from ``df``'s columns.

    Each target column takes the source column with the same name ignoring
    case, converted with :func:`exact_cast` (lossless or NULL). A target with
    no source column becomes a typed NULL. Source columns that no target
    names are not selected, so the projection drops them.
    """
    cols = []
    for target in schema.fields:
        src = find_column(df, target.name)
        if src is None:
            expr = F.lit(None).cast(target.dataType)
        else:
            expr = exact_cast(_source(src), src.dataType, target.dataType)
        cols.append(expr.alias(target.name))
    return cols


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = (), rescue: bool = False) -> DataFrame:
    """Conform ``df`` to ``schema`` (names, order, types); keep ``keep`` as they are.

    With ``rescue``, two more columns hold what is needed to undo it, see :func:`restore`.
    """
    more = rescued_columns(df, schema, keep) if rescue else []
    return df.select(*conform_columns(df, schema), *[F.col(f"`{k}`") for k in keep], *more)


RESCUED, SOURCE_SCHEMA = "_rescued", "_source_schema"


def rescued_columns(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> list[Column]:
    """What conforming ``df`` loses, as a VARIANT, and the schema of ``df`` as JSON.

    Lost are columns that ``schema`` doesn't know, values that can't be converted, and
    values that conversion changes; each is kept as ``c`` and its column's place. The VARIANT is NULL where nothing is lost, as in
    most rows of a familiar file.
    """
    lost = []
    for place, source in enumerate(df.schema.fields):
        if source.name in keep:
            continue
        value, target = _source(source), find_column(schema, source.name)
        if target is not None and find_column(df, target.name) == source:
            if target.dataType == source.dataType:
                continue
            # As text, so that -0.0 differs from 0.0.
            after = exact_cast(value, source.dataType, target.dataType).try_cast(source.dataType)
            value = F.when(~value.cast("string").eqNullSafe(after.cast("string")), value)
        lost.append(value.alias(f"c{place}"))
    kept = F.lit(None).cast("variant")
    if lost:
        kept = F.when(reduce(or_, (c.isNotNull() for c in lost)), F.to_variant_object(F.struct(*lost)))
    return [kept.alias(RESCUED), F.lit(df.schema.json()).alias(SOURCE_SCHEMA)]


def restore(conformed: DataFrame, source: StructType, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """The rows that had the schema ``source`` before :func:`conform`, as they were.

    ``conformed`` holds rows conformed to ``schema`` with ``rescue`` and the same ``keep``,
    possibly of many source schemas; see :func:`source_schemas`.
    """
    columns = []
    for place, field in enumerate(source.fields):
        rescued, target = F.variant_get(RESCUED, f"$.c{place}", field.dataType.simpleString()), find_column(schema, field.name)
        if field.name in keep:
            value = F.col(f"`{field.name}`")
        elif target is not None and find_column(source, target.name) == field:
            value = F.coalesce(rescued, F.col(f"`{target.name}`").try_cast(field.dataType))
        else:
            value = rescued
        columns.append(value.alias(field.name))
    return conformed.where(F.col(SOURCE_SCHEMA) == source.json()).select(*columns)


def source_schemas(conformed: DataFrame) -> list[StructType]:
    """The distinct schemas that rescued rows came with; as many as publishers have had, not as files."""
    found = conformed.select(SOURCE_SCHEMA).distinct().collect()
    return [StructType.fromJson(json.loads(text)) for text in sorted(r[0] for r in found)]


@dataclass(frozen=True)
class Projected:
    """One output column of a projection: its name, source name and type.

    ``truncate`` selects the cast used when the type narrows: truncation
    toward zero (a count stored as 1.9 becomes 1) instead of a lossless cast.
    """

    name: str
    source: str
    dtype: DataType
    truncate: bool = True


def project(df: DataFrame, columns: Sequence[Projected], keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename ``columns``, narrowing types; everything else is dropped.

    Source names are matched ignoring case. ``keep`` names extra columns to
    carry along unchanged (for example a lineage column a report needs).
    """
    out = []
    for c in columns:
        src = find_column(df, c.source)
        if src is None:
            raise ValueError(f"column {c.source!r} not found for {c.name!r}")
        expr = _source(src)
        if src.dataType != c.dtype:
            expr = truncating_cast(expr, c.dtype) if c.truncate else exact_cast(expr, src.dataType, c.dtype)
        out.append(expr.alias(c.name))
    return df.select(*out, *[F.col(f"`{k}`") for k in keep])


def missing_columns(df_or_schema: DataFrame | StructType, required: Iterable[str]) -> list[str]:
    """Required names that no column matches, ignoring case, in the given order."""
    return [name for name in required if find_column(df_or_schema, name) is None]


class MissingColumnsError(ValueError):
    """Raised with every missing required column named at once."""

    def __init__(self, missing: Sequence[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} lacks required columns: {', '.join(self.missing)}")


def require(df: DataFrame, required: Iterable[str], where: str = "input") -> DataFrame:
    """Fail, naming every missing column, unless ``df`` supplies all of ``required``.

    The check reads only the schema; no job runs.
    """
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing, where)
    return df


def stamp(df: DataFrame, at: str | Column | None = None, name: str = "_ingestion_timestamp") -> DataFrame:
    """Add one load time shared by every row.

    By default the time of the query (``current_timestamp`` is evaluated once
    per query); a caller may pass a fixed time as text or a column.
    """
    if at is None:
        value = F.current_timestamp()
    elif isinstance(at, str):
        value = F.lit(at).cast("timestamp")
    else:
        value = at
    return df.withColumn(name, value)


def calendar(df: DataFrame, ts: str, prefix: str = "pickup") -> DataFrame:
    """Add ``<prefix>_year``, ``_month`` (1-12) and ``_hour`` (0-23) of ``ts``.

    On a ``timestamp_ntz`` column these are wall-clock parts, unaffected by
    the session time zone; a NULL time gives NULL parts.
    """
    c = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}_year": F.year(c),
            f"{prefix}_month": F.month(c),
            f"{prefix}_hour": F.hour(c),
        }
    )


def drift_rows(
    table_name: str,
    schema: StructType,
    canonical: StructType,
    ignore: Iterable[str] = (),
) -> list[tuple]:
    """Differences of one source schema from the canonical one.

    Returns (table_name, column_name, issue, source_type) tuples: 'missing',
    'case', 'type' for canonical columns and 'extra' for unknown source
    columns. Works on schemas only; it reads no data.
    """
    skip = {n.lower() for n in ignore}
    fields = [f for f in schema.fields if f.name.lower() not in skip]
    source = StructType(fields)
    rows: list[tuple] = []
    for target in canonical.fields:
        src = find_column(source, target.name)
        if src is None:
            rows.append((table_name, target.name, "missing", None))
            continue
        if src.name != target.name:
            rows.append((table_name, target.name, "case", src.dataType.simpleString()))
        if src.dataType != target.dataType:
            rows.append((table_name, target.name, "type", src.dataType.simpleString()))
    known = {t.name.lower() for t in canonical.fields}
    for f in fields:
        if f.name.lower() not in known:
            rows.append((table_name, f.name, "extra", f.dataType.simpleString()))
    return rows


DRIFT_SCHEMA = "table_name string, column_name string, issue string, source_type string"


def drift_report(spark: SparkSession, tables: dict[str, Sequence[StructType]], canonical: StructType, ignore: Iterable[str] = ()) -> DataFrame:
    """Drift of several tables against ``canonical``, each with the schemas of its
    files. What several schemas of a table have in common is reported once."""
    ignore = list(ignore)
    rows = [r for name, schemas in tables.items() for one in schemas for r in drift_rows(name, one, canonical, ignore)]
    return spark.createDataFrame(list(dict.fromkeys(rows)), DRIFT_SCHEMA)
