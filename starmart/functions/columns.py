"""Scalar column expressions.

All helpers return ``Column`` objects built from Spark's native functions, so they
stay inside whole-stage code generation. Times are built as ``timestamp_ntz``
from epoch values, which keeps every result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _sas_epoch() -> Column:
    return F.lit("1960-01-01").cast("date")


# Day offsets from 1960-01-01 that still land in years 1 to 9999.
SAS_DAY_MIN = -715509
SAS_DAY_MAX = 2936549


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a zone-free timestamp, keeping the fraction of a second."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def epoch_ms_to_second(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a zone-free timestamp cut down to the whole second (floor)."""
    m = _col(ms)
    seconds = (m - F.pmod(m, F.lit(1000))) / F.lit(1000)
    return F.timestamp_add("SECOND", seconds.cast("long"), _epoch())


def weekday_number(ts: ColumnOrName, numbering: str = "monday0") -> Column:
    """Day of week in one of three numberings.

    ``monday0``: Monday 0 .. Sunday 6; ``sunday0``: Sunday 0 .. Saturday 6;
    ``sunday1``: Sunday 1 .. Saturday 7.
    """
    t = _col(ts)
    if numbering == "monday0":
        return F.weekday(t)
    if numbering == "sunday0":
        return F.dayofweek(t) - 1
    if numbering == "sunday1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday numbering: {numbering!r}")


def calendar_parts(ts: ColumnOrName, numbering: str = "monday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_number(t, numbering),
    }


def int_of_decimal_text(text: ColumnOrName, type_name: str = "int") -> Column:
    """Whole-number text to an integer type; anything else (``''``, fractions, overflow) is null."""
    t = _col(text)
    return F.when(t.rlike(r"^\s*[+-]?[0-9]+\s*$"), t.try_cast(type_name))


def decimal_of(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``, rounding halves away from zero; misfits give null."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def whole_seconds(c: ColumnOrName) -> Column:
    """A duration rounded to whole seconds, halves away from zero, as ``decimal(18,0)``."""
    return _col(c).try_cast("decimal(18,5)").try_cast("decimal(18,0)")


def sas_days_to_date(days: ColumnOrName) -> Column:
    """Days since 1960-01-01, cut toward zero; NaN, null and years outside 1-9999 give null."""
    d = _col(days)
    whole = F.when(~F.isnan(d), d).try_cast("int")
    return F.when(whole.between(SAS_DAY_MIN, SAS_DAY_MAX), F.date_add(_sas_epoch(), whole))


def to_date_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Parse text with a date pattern; text that does not parse gives null."""
    return F.try_to_date(_col(text), pattern)


def two_digit_month(d: ColumnOrName) -> Column:
    """Month of a date or timestamp as two-digit text ``'01'``..``'12'``."""
    return F.lpad(F.month(_col(d)).cast("string"), 2, "0")
