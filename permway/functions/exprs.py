"""Column expressions shared by the reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

COUNT = DecimalType(20, 0)
MONEY_SUM = DecimalType(22, 2)


def ratio(num: Column, den: Column, scale: int = 2, num_type: DecimalType = COUNT,
          precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    The division runs in decimals (18 fraction digits for the input types
    used here), never in doubles, and gives NULL when ``den`` is 0 or NULL.
    Pass ``num_type=MONEY_SUM`` for a sum of money.
    """
    quotient = F.try_divide(num.cast(num_type), den.cast(COUNT))
    return F.round(quotient, scale).cast(DecimalType(precision, scale))


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded half up."""
    return ratio(part * F.lit(100), whole, scale)


def years_before(day: Column, years: int) -> Column:
    """The date ``years`` years before ``day``; 29 February becomes 28 February."""
    return F.add_months(day, -12 * years)


def hour_slot(ts: Column) -> Column:
    """A zone-less timestamp truncated to its clock hour, still zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def ts_lit(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(TimestampNTZType())


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(DateType())


def monday_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def clock_seconds(time: Column) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` string; NULL for anything else."""
    part = [F.get(F.split(time, ":"), F.lit(i)).try_cast("int") for i in range(3)]
    return part[0] * 3600 + part[1] * 60 + part[2]
