"""Cleaning steps from raw flows to the silver layer. They select columns by type and work on any flat table."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from flowsieve.functions.columns import quote, quote_all
from flowsieve.schema import ID_COLUMNS
from flowsieve.sources.tables import create_small_dataframe

FLOATING_TYPES = ("float", "double")

_OVERFLOW_SCALE_FACTOR = 2.0**-600

# Fill values by column name. None means the column has no finite values.
type Means = Mapping[str, float | None]


def columns_of_type(
    df: DataFrame, types: Collection[str] = FLOATING_TYPES
) -> list[str]:
    return [name for name, type_name in df.dtypes if type_name in types]


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns by case-sensitive name, unlike ``DataFrame.drop``. Missing columns are ignored."""
    return df.select(quote_all(name for name in df.columns if name not in columns))


def infinite_to_null(
    df: DataFrame, types: Collection[str] = FLOATING_TYPES
) -> DataFrame:
    """Replace positive and negative infinity with null, leaving NaN unchanged."""
    return _replace_with_null(df, columns_of_type(df, types), [math.inf, -math.inf])


def column_means(df: DataFrame, types: Collection[str] = FLOATING_TYPES) -> DataFrame:
    """Return each column's ``mean_value`` over finite values, ``finite_count`` and ``gap_count`` (all other values)."""
    stats = _mean_per_column(df, columns_of_type(df, types))
    schema = (
        "column_name STRING, mean_value DOUBLE, finite_count BIGINT, gap_count BIGINT"
    )
    return create_small_dataframe(df.sparkSession, stats, schema)


def fit_means(df: DataFrame, types: Collection[str] = FLOATING_TYPES) -> Means:
    """Compute each column's mean for imputation in a single pass.

    Floating-point summation is order-dependent. Collecting the means to the driver ensures that every task and
    every task retry imputes the same value.
    """
    return {
        name: mean
        for name, mean, _, _ in _mean_per_column(df, columns_of_type(df, types))
    }


def fill_missing_values(df: DataFrame, means: Means) -> DataFrame:
    """Replace null, NaN and infinite values with their column's entry in ``means``, preserving the column type."""
    nullified_df = _replace_with_null(df, means, [math.inf, -math.inf, math.nan])
    return nullified_df.fillna(
        {quote(name): mean for name, mean in means.items() if mean is not None}
    )


def impute_mean(df: DataFrame, types: Collection[str] = FLOATING_TYPES) -> DataFrame:
    """Impute missing values with global column means. A column with no finite values becomes all null."""
    return fill_missing_values(df, fit_means(df, types))


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns: null equals null, NaN equals NaN, 0.0 equals -0.0.

    Duplicates are combined map-side, so a record that is repeated a billion times shuffles only one row per task.
    """
    return df.distinct()


def clean(bronze_df: DataFrame, types: Collection[str] = FLOATING_TYPES) -> DataFrame:
    """Clean bronze into silver. Imputation runs first: duplicates affect the means, and rows it makes equal merge."""
    return deduplicate(impute_mean(bronze_df, types))


def build_silver(flows: DataFrame) -> DataFrame:
    """Build the silver layer from a typed flow table that still has its ID columns."""
    return clean(drop_columns(flows, ID_COLUMNS))


def _mean_per_column(
    df: DataFrame, columns: list[str], scale: float = 1
) -> list[tuple]:
    """Return (name, mean, finite count, missing count) per column. Sums that overflow are recomputed scaled down."""
    if not columns:
        return []
    finite_exprs = [
        f"if(abs({name}) < double('inf'), {name} * {scale}D, NULL)"
        for name in quote_all(columns)
    ]
    sums, counts = (
        ", ".join(f"{aggregate}({expr})" for expr in finite_exprs)
        for aggregate in ("sum", "count")
    )
    row_count, sums, counts = df.selectExpr(
        "count(*)", f"array({sums})", f"array({counts})"
    ).first()
    stats = {
        name: (
            name,
            column_sum / count / scale if count else None,
            count,
            row_count - count,
        )
        for name, column_sum, count in zip(columns, sums, counts, strict=True)
    }
    overflowed_columns = [
        name
        for name, column_sum in zip(columns, sums, strict=True)
        if not math.isfinite(column_sum or 0)
    ]
    return list(
        (
            stats
            | {
                row[0]: row
                for row in _mean_per_column(
                    df, overflowed_columns, _OVERFLOW_SCALE_FACTOR
                )
            }
        ).values()
    )


def _replace_with_null(
    df: DataFrame, columns: Collection[str], values: list[float]
) -> DataFrame:
    return df.replace(
        values, None, quote_all(name for name in columns_of_type(df) if name in columns)
    )
