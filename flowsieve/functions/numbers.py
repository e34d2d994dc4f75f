"""Arithmetic on values that may be null, NaN or infinite."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.columns import ColumnOrName, as_column

_OVERFLOW_SCALE = 2.0**-600


def is_finite(value: ColumnOrName) -> Column:
    """Check for a finite value, propagating nulls. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def is_infinite(value: ColumnOrName) -> Column:
    return F.abs(value) == math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``. Null maps to ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def integer_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of ``/``, which rounds to a double."""
    return F.call_function("div", value, F.lit(divisor))


def rounded_ratio(numerator: Column, count: Column, decimals: int) -> Column:
    """Divide an integer-valued decimal by a positive count, rounding half away from zero exactly. Return a double."""
    scale = 10**decimals
    remainder = (numerator % count).cast("long")
    fraction = integer_divide(
        2 * scale * remainder + F.when(remainder < 0, -count).otherwise(count),
        2 * count,
    )
    return (
        (integer_divide(numerator, count).cast("decimal(20,0)") * scale + fraction)
        / scale
    ).cast("double")


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``. Return 0 instead of null if there are no values."""
    return F.coalesce(
        F.sum(value if where is None else F.when(where, as_column(value))), F.lit(0)
    )


def aggregate_without_overflow(
    agg_func: Callable[[Column], Column], value: ColumnOrName
) -> Column:
    """Apply ``avg`` or ``stddev_pop`` to finite values, rescaling them if the intermediate sum overflows."""
    value = as_column(value)
    return F.coalesce(
        finite(agg_func(value)), agg_func(value * _OVERFLOW_SCALE) / _OVERFLOW_SCALE
    )


def squared_distance(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    differences = (a - b for a, b in zip(left, right, strict=True))
    return reduce(operator.add, (difference * difference for difference in differences))
