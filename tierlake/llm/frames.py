"""Add computed columns to rows inside Arrow batches, whatever else the rows hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAST_ID = (1 << 63) - 1
ROWS = 2000


def without(df: DataFrame, added: str) -> DataFrame:
    """``df`` without the columns that the DDL string ``added`` names, ignoring case."""
    names = {f.name.lower() for f in StructType.fromDDL(added)}
    return df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in names))


def add_columns(df: DataFrame, inputs: list[str], added: str, compute: Callable[..., list]) -> DataFrame:
    """``df`` with the columns of ``added``, which ``compute`` returns for a batch.

    ``compute`` gets one Arrow array for each of ``inputs`` and returns one array
    or list per added column. Columns of ``df`` whose names start with ``_input``
    are only read, not returned.
    """
    kept = [c for c in without(df, added).columns if not c.startswith("_input")]
    schema = StructType([df.schema[c] for c in kept] + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            made = compute(*batch.columns[len(kept) :])
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made], schema.names)

    sources = [F.col(f"`{c}`").alias(f"_read_{i}") for i, c in enumerate(inputs)]
    return df.select(*(F.col(f"`{c}`") for c in kept), *sources).mapInArrow(run, schema)


def id_key(column: str) -> Column:
    """An id as a long; NULL counts as the largest."""
    return F.coalesce(F.col(f"`{column}`").cast("long"), F.lit(LAST_ID))


def text_key(column: str) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce(F.col(f"`{column}`"), F.lit("")))
