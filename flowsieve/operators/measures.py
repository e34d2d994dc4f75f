"""Unpivot numeric columns so that a statistic is defined once and its query plan stays small for any table width."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import ColumnOrName, column, quote
from flowsieve.sources.tables import create_small_dataframe


def unpivot_values(
    df: DataFrame, columns: Sequence[str], *id_columns: ColumnOrName
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_columns``, a zero-based ``column_no`` and ``value`` as a double.

    Indices are cheaper to group and shuffle than names; :func:`resolve_column_names` restores the names afterwards.
    """
    types = dict(df.dtypes)
    double_columns = [
        quote(name) if types.get(name) == "double" else column(name).cast("double")
        for name in columns
    ]
    return df.select(
        *id_columns,
        F.posexplode(F.array(double_columns).cast("array<double>")).alias(
            "column_no", "value"
        )
    )


def column_name(column_idx: ColumnOrName, columns: Sequence[str]) -> Column:
    """Return the name of the column at the given index."""
    return F.get(F.lit(list(columns)).cast("array<string>"), column_idx)


def resolve_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, preserving column order."""
    return df.withColumn(
        "column_no", column_name("column_no", columns)
    ).withColumnRenamed("column_no", "column_name")


def complete_column_statistics(
    stats_df: DataFrame, columns: Sequence[str], count_columns: list[str]
) -> DataFrame:
    """Resolve names in per-column statistics, adding a row with ``count_columns`` set to 0 for each missing column."""
    names_df = create_small_dataframe(
        stats_df.sparkSession,
        list(enumerate(columns)),
        "column_no INT, column_name STRING",
    )
    return (
        names_df.join(stats_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )
