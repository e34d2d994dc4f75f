"""Pairwise sums of products over the columns of a wide table, used to compute correlations.

A table of 120 columns has over 7,000 pairs, far too many for one aggregate expression each. Every task instead
multiplies its Arrow batches as matrices and emits one row of partial sums per pair, which Spark aggregates by pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import quote_all
from flowsieve.functions.numbers import finite, aggregate_without_overflow
from flowsieve.operators.measures import unpivot_values
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SUM_COLUMNS = ("rows", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


@dataclass(frozen=True)
class Scaling:
    """Mean and standard deviation, after mean imputation, of each column with at least two distinct finite values."""

    columns: list[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "Scaling":
        unpivoted_df = unpivot_values(df, columns).withColumn("value", finite("value"))
        stats_df = unpivoted_df.groupBy("column_no").agg(
            aggregate_without_overflow(F.avg, "value").alias("mean"),
            (
                aggregate_without_overflow(F.stddev_pop, "value")
                * F.sqrt(F.count("value") / F.count("*"))
            ).alias("deviation"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        non_constant_stats = sorted(stats_df.where("varies").collect())
        return cls(
            [columns[row.column_no] for row in non_constant_stats],
            np.array([row.mean for row in non_constant_stats]),
            np.array([row.deviation or 1.0 for row in non_constant_stats]),
        )


def standard_scores(
    columns: list[pa.Array], means: np.ndarray, stddevs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return z-scores (0 for missing values) and a mask of the finite values, with one matrix row per input column."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )
    finite_mask = np.isfinite(values)
    z_scores = (values - means[:, None]) / stddevs[:, None]
    z_scores[~finite_mask] = 0.0
    return z_scores, finite_mask


def pair_moments(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute sums of standardised values for each column pair, over the rows where both columns are finite.

    ``a <= b`` are indices into ``scaling.columns``; the sums are ``rows``, ``sum_a``, ``sum_b``, ``sum_aa``,
    ``sum_bb`` and ``sum_ab``.
    """
    num_columns = len(scaling.columns)
    means = scaling.means
    stddevs = scaling.deviations
    schema = "a INT, b INT, " + ", ".join(f"{name} DOUBLE" for name in _SUM_COLUMNS)
    if not num_columns:
        return df.sparkSession.createDataFrame([], schema)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, sum_squares, cross_products = np.zeros(
            (4, num_columns, num_columns)
        )
        for batch in batches:
            z_scores, finite_mask = standard_scores(batch.columns, means, stddevs)
            finite_mask = finite_mask.astype(np.float64)
            counts += finite_mask @ finite_mask.T
            sums += z_scores @ finite_mask.T
            sum_squares += np.square(z_scores) @ finite_mask.T
            cross_products += z_scores @ z_scores.T
        a, b = np.array(np.triu_indices(num_columns), dtype=np.int32)
        totals = [
            counts[a, b],
            sums[a, b],
            sums[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            cross_products[a, b],
        ]
        yield pa.record_batch([a, b, *totals], names=["a", "b", *_SUM_COLUMNS])

    partial_sums = df.select(quote_all(scaling.columns)).mapInArrow(
        sum_products, schema
    )
    return partial_sums.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
