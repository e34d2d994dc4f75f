"""Principal component analysis (PCA) of a wide export's double columns, with mean imputation of missing values.

The correlation matrix is aggregated across the cluster. Only that matrix, whose size depends on the column count
rather than the row count, is collected to the driver and decomposed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from flowsieve.functions.columns import quote, quote_all
from flowsieve.operators.cleaning import columns_of_type
from flowsieve.operators.moments import Scaling, pair_moments, standard_scores
from flowsieve.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. ``weights`` has one row per component and one column per column of ``scaling``."""

    scaling: Scaling
    eigenvalues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, components: int = 10) -> "PrincipalComponents":
        """Fit the top components of the correlation matrix, excluding columns without two distinct finite values."""
        scaling = Scaling.fit(df, columns_of_type(df, ["double"]))
        # A mean-imputed value has a z-score of 0, so it adds nothing to any sum of products.
        cross_products = np.zeros((len(scaling.columns),) * 2)
        for a, b, sum_ab in (
            pair_moments(df, scaling).select("a", "b", "sum_ab").collect()
        ):
            cross_products[a, b] = cross_products[b, a] = sum_ab
        norms = np.sqrt(cross_products.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            cross_products / np.outer(norms, norms)
        )
        weights = eigenvectors.T[::-1][:components]
        signs = np.where(weights.sum(axis=1, keepdims=True) < 0, -1.0, 1.0)
        return cls(scaling, eigenvalues[::-1][:components].clip(min=0), weights * signs)

    def explained_variation(self, spark: SparkSession) -> DataFrame:
        """Return the ``eigenvalue``, ``explained_share`` and ``cumulative_share`` of each component."""
        variance_ratios = self.eigenvalues / len(self.scaling.columns)
        rows = list(
            zip(
                range(1, len(variance_ratios) + 1),
                self.eigenvalues,
                variance_ratios,
                variance_ratios.cumsum(),
                strict=True,
            )
        )
        schema = "component_no INT, eigenvalue DOUBLE, explained_share DOUBLE, cumulative_share DOUBLE"
        return create_small_dataframe(spark, rows, schema)

    def column_weights(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` of each column in each component."""
        rows = [
            (component_no, column, weight)
            for component_no, weights in enumerate(self.weights, start=1)
            for column, weight in zip(self.scaling.columns, weights, strict=True)
        ]
        return create_small_dataframe(
            spark, rows, "component_no INT, column_name STRING, weight DOUBLE"
        )

    def scores(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return each row's ``key_column`` with its scores ``component_1``, ``component_2`` and so on."""
        if not self.scaling.columns:
            return df.select(quote(key_column))
        means = self.scaling.means
        stddevs = self.scaling.deviations
        weights = self.weights
        output_columns = [
            key_column,
            *(
                f"component_{component_no}"
                for component_no in range(1, len(weights) + 1)
            ),
        ]

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, *columns = batch.columns
                yield pa.record_batch(
                    [keys, *(weights @ standard_scores(columns, means, stddevs)[0])],
                    names=output_columns,
                )

        schema = StructType(
            [
                df.schema[key_column],
                *(StructField(name, DoubleType()) for name in output_columns[1:]),
            ]
        )
        return df.select(quote_all([key_column, *self.scaling.columns])).mapInArrow(
            project_batches, schema
        )
