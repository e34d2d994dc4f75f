"""Helpers for quoting column names and combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a column name as an identifier so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name, such as one taken from a file header."""
    return F.col(quote(name))


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(F.isnotnull(name) for name in names)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return all_of(
        F.equal_null(f"{left_alias}.{key}", f"{right_alias}.{key}")
        for key in quote_all(join_keys)
    )
