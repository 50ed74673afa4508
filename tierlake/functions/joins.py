"""Joins against lookup (dimension) tables.

A lookup table is broadcast only after its size has been checked: at most as many
rows as could fit are read and their bytes added up. Above the bound the join
falls back to a shuffle join that AQE may still re-plan at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

# Largest lookup table broadcast to every task.
MOST_BROADCAST_BYTES = 32 << 20
FIXED_BYTES = 8  # what a value takes at least


def _more_bytes(field: StructField) -> Column:
    """The bytes of a column's value beyond ``FIXED_BYTES``."""
    if isinstance(field.dataType, NumericType):
        return F.lit(0)
    return F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))


def fits_broadcast(dim: DataFrame, most_bytes: int = MOST_BROADCAST_BYTES) -> bool:
    """True when the values of ``dim`` take at most ``most_bytes`` in all."""
    least = FIXED_BYTES * len(dim.columns)
    size = F.lit(least) + sum((_more_bytes(f) for f in dim.schema.fields), F.lit(0))
    return (dim.limit(most_bytes // least + 1).agg(F.sum(size)).head()[0] or 0) <= most_bytes


def checked_broadcast(dim: DataFrame, most_bytes: int = MOST_BROADCAST_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint if its size was checked to be small."""
    return F.broadcast(dim) if fits_broadcast(dim, most_bytes) else dim
