"""Detect redundant features in a wide export using pairwise correlation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_of, quote_all
from flowsieve.functions.numbers import clamp, is_finite
from flowsieve.operators.cleaning import columns_of_type
from flowsieve.operators.measures import column_name
from flowsieve.operators.moments import Scaling, pair_moments
from flowsieve.sources.scratch import checkpoint

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_MIN_STABLE_SPREAD = 1e-5


def correlated_pairs(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return pairs of double columns whose absolute Pearson correlation is at least ``threshold``.

    Each pair uses the ``row_count`` rows in which both values are finite; nothing is imputed.
    A pair is omitted if either column is constant on those rows, since its correlation is undefined.
    """
    scaling = Scaling.fit(df, sorted(columns_of_type(df, ["double"])))
    pairs = checkpoint(_correlate_moments(pair_moments(df, scaling)))
    correlations = pairs.where("is_trusted").drop("is_trusted")
    # Safe to collect: the size depends on the number of columns, not the number of rows.
    if unstable_pairs := [
        (a, b) for a, b in pairs.where(~F.col("is_trusted")).select("a", "b").collect()
    ]:
        correlations = correlations.unionByName(
            _correlate_directly(df, scaling.columns, unstable_pairs)
        )
    return correlations.where(is_finite("r") & (F.abs("r") >= threshold)).select(
        column_name("a", scaling.columns).alias("column_a"),
        column_name("b", scaling.columns).alias("column_b"),
        "row_count",
        clamp("r", -1, 1).alias("correlation"),
    )


def _correlate_moments(moments: DataFrame) -> DataFrame:
    """Compute each pair's ``row_count``, coefficient ``r`` and numerical stability flag ``is_trusted``."""
    count = F.col("rows")
    centred = {
        x + y: F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(f"sum_{y}") / count
        for x, y in ("aa", "bb", "ab")
    }
    is_stable = all_of(
        centred[square] > F.col(f"sum_{square}") * _MIN_STABLE_SPREAD
        for square in ("aa", "bb")
    )
    return moments.where((F.col("a") < F.col("b")) & (count >= 2)).select(
        "a",
        "b",
        count.cast("bigint").alias("row_count"),
        F.try_divide(centred["ab"], F.sqrt(centred["aa"] * centred["bb"])).alias("r"),
        is_stable.alias("is_trusted"),
    )


def _correlate_directly(
    df: DataFrame, columns: list[str], pairs: list[tuple[int, int]]
) -> DataFrame:
    """Recompute correlations for pairs in which a column has zero or near-zero variance where both are finite.

    Each partition accumulates one set of moments per pair, centred on that pair's means, and Spark merges them.
    """

    def compute_centred_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = {}
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            finite_mask = np.isfinite(values)
            for a, b in pairs:
                samples = values[[a, b]][:, finite_mask[a] & finite_mask[b]]
                if size := samples.shape[1]:
                    # Shift by the first value so a constant column has exactly zero variance despite rounding.
                    batch_mean = samples[:, 0] + (samples - samples[:, :1]).mean(axis=1)
                    count, mean, comoments = moments.get((a, b), (0, batch_mean, 0))
                    centred = samples - batch_mean[:, None]
                    delta = batch_mean - mean
                    weight = size / (count + size)
                    comoments = (
                        comoments
                        + centred @ centred.T
                        + np.outer(delta, delta) * count * weight
                    )
                    moments[a, b] = count + size, mean + delta * weight, comoments
        if moments:
            records = [
                (*pair, count, *mean, *comoments.flat)
                for pair, (count, mean, comoments) in moments.items()
            ]
            yield pa.record_batch(
                list(zip(*records, strict=True)),
                ["a", "b", "rows", "x", "y", "xx", "xy", "yx", "yy"],
            )

    schema = "a BIGINT, b BIGINT, rows BIGINT, x DOUBLE, y DOUBLE, xx DOUBLE, xy DOUBLE, yx DOUBLE, yy DOUBLE"
    partial_moments = df.select(quote_all(columns)).mapInArrow(
        compute_centred_moments, schema
    )
    window = Window.partitionBy("a", "b")
    count = F.col("rows")
    shifted = partial_moments.withColumns(
        {mean: F.col(mean) - F.max_by(mean, count).over(window) for mean in "xy"}
    )
    merged_comoments = {
        u
        + v: F.sum(F.col(u + v) + count * F.col(u) * F.col(v))
        - F.sum(count * F.col(u)) * F.sum(count * F.col(v)) / F.sum(count)
        for u, v in ("xx", "xy", "yy")
    }
    coefficient = F.try_divide(
        merged_comoments["xy"],
        F.sqrt(merged_comoments["xx"]) * F.sqrt(merged_comoments["yy"]),
    )
    by_pair = shifted.groupBy(*(F.col(name).cast("int").alias(name) for name in "ab"))
    return by_pair.agg(F.sum(count).alias("row_count"), coefficient.alias("r"))
