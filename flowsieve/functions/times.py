"""Arithmetic on ``timestamp_ntz`` values, in microseconds since the Unix epoch.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.columns import ColumnOrName, as_column
from flowsieve.functions.numbers import integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)

# ISO date strings, which unlike Python dates can represent any year. None represents a null date.
type Dates = Collection[str | None]


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def micros(timestamp: ColumnOrName) -> Column:
    return integer_divide(
        as_column(timestamp) - midnight(_EPOCH), F.lit(timedelta(microseconds=1))
    )


def from_micros(value: ColumnOrName) -> Column:
    return F.timestamp_add("MICROSECOND", value, midnight(_EPOCH))


def floor_to(value: ColumnOrName, width: int) -> Column:
    """Round the value down (towards negative infinity) to a multiple of ``width``."""
    return as_column(value) - F.pmod(value, F.lit(width))


def period_start(timestamp: ColumnOrName, width: int) -> Column:
    """Return the start of the timestamp's tumbling window of ``width`` microseconds, in epoch microseconds."""
    return floor_to(micros(timestamp), width)


def on_dates(value: Column, dates: Dates) -> Column:
    """Check whether a date is in ``dates``."""
    in_dates = value.isin([F.lit(day).cast("date") for day in dates if day is not None])
    return in_dates | value.isNull() if None in dates else in_dates
