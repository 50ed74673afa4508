"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType)


def wallclock(text: str) -> Column:
    """A ``timestamp_ntz`` literal: wall-clock time with no zone attached.

    ``lit(datetime)`` would produce a zoned timestamp that shifts with the
    session zone; a cast from text does not.
    """
    return F.lit(text).cast("timestamp_ntz")


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero, as decimal arithmetic does.

    The value first becomes a decimal with 10 fractional digits, which absorbs
    the binary noise of a floating mean (1.2549999999 stays a tie at 1.255),
    and is then rounded HALF_UP and returned as a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = F.round(c.try_cast("decimal(38,10)"), scale).cast("double")
    # NaN, infinities and values beyond the decimal range keep Spark's double rounding.
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(exact, F.round(c, scale)))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double"))


def percent_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Like :func:`percent`, but 0 when ``whole`` is 0 (an empty input lost nothing)."""
    return F.coalesce(percent(part, whole), F.lit(0.0))


def exact_cast(col: Column, source: DataType, target: DataType) -> Column:
    """Cast that keeps a value only when it converts without loss.

    Wider integers that fit, and doubles holding an integral value, convert to
    an integral target; anything else (1.5, NaN, out of range, unparsable
    text) becomes NULL instead of failing the job or silently truncating.
    """
    if source == target:
        return col
    converted = col.try_cast(target)
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        return F.when(converted.cast(source) == col, converted)
    return converted


def truncating_cast(col: Column, target: DataType) -> Column:
    """Cast that truncates fractions toward zero and turns failures into NULL.

    1.9 gives 1 and -1.9 gives -1; NaN and values out of range give NULL.
    """
    return col.try_cast(target)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` for wall-clock (``timestamp_ntz``) values.

    Computed from the day-time interval ``end - start``, which never
    consults the session time zone; ``timestamp_diff`` does for local times
    that a daylight-saving change skips (02:30 on a spring-forward night).
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    iv = e - s
    return (
        F.extract(F.lit("DAY"), iv).cast("long") * F.lit(86_400_000_000)
        + F.extract(F.lit("HOUR"), iv).cast("long") * F.lit(3_600_000_000)
        + F.extract(F.lit("MINUTE"), iv).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long")
    )


def plus_hours(ts: Column | str, hours: Column | int) -> Column:
    """A wall-clock time ``hours`` later, without any time-zone shift."""
    c = F.col(ts) if isinstance(ts, str) else ts
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return c + F.make_dt_interval(F.lit(0), h.cast("int"), F.lit(0), F.lit(0))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept, zone-free."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` as a double."""
    return duration_seconds(start, end) / F.lit(60.0)


def normalized_flag(col: Column | str) -> Column:
    """Trim white space and upper-case a one-letter flag (' n' -> 'N')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wallclock_as_instant(col: Column | str) -> Column:
    """Read a wall-clock (``timestamp_ntz``) value as that time in UTC.

    Gives a zoned ``timestamp`` without consulting the session zone, for
    operators that need one (event-time watermarks, for instance).
    """
    return F.timestamp_micros(micros_between(wallclock(_EPOCH_NTZ), col))


def instant_as_wallclock(col: Column | str) -> Column:
    """Inverse of :func:`wallclock_as_instant`: the UTC wall-clock time of an instant."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = (F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return wallclock(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
