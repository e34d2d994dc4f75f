"""Attack clustering with k-means on log-scaled duration, packet count and byte count.

Flows are pre-aggregated into the cells of a fine grid. K-means then runs on the cell means, weighted by flow count.
The number of cells plateaus as the number of flows grows.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.flows import SIZE_FEATURES, log_size_features
from flowsieve.functions.numbers import squared_distance
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import create_small_dataframe

type Point = tuple[float, ...]

_GRID_CELL_SIZE = 0.25


@dataclass(frozen=True)
class FlowClusters:
    """Fitted clusters. Flows are assigned to the nearest of ``anchors``; ``centres`` holds each cluster's mean."""

    anchors: list[Point]
    centres: list[Point]
    sizes: list[int]

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        clusters: int = 5,
        max_iterations: int = 20,
        seed: int = 0,
    ) -> "FlowClusters":
        """Fit the requested number of non-empty clusters, or one per distinct point if there are fewer points."""
        points = flows.withColumns(log_size_features()).select(*SIZE_FEATURES)
        grid = points.groupBy(
            *(
                F.floor(F.col(axis) / _GRID_CELL_SIZE).alias(f"cell_{axis}")
                for axis in SIZE_FEATURES
            )
        )
        cells = checkpoint(
            grid.agg(
                F.count("*").alias("flows"),
                *(F.avg(axis).alias(axis) for axis in SIZE_FEATURES),
            )
        )
        anchors = cells.select(*SIZE_FEATURES).take(clusters + 1)
        if not anchors:
            return cls([], [], [])
        if len(anchors) > clusters:
            vectors = VectorAssembler(
                inputCols=list(SIZE_FEATURES), outputCol="features"
            ).transform(cells)
            k_means = KMeans(
                k=clusters,
                weightCol="flows",
                maxIter=max_iterations,
                tol=0.01,
                seed=seed,
            )
            anchors = k_means.fit(vectors).clusterCenters()
        model = cls._measure(
            points, sorted(tuple(map(float, anchor)) for anchor in anchors)
        )
        # If the points occupy too few cells, seed the missing clusters with the points farthest from all anchors.
        while len(model.anchors) < clusters:
            distances = points.select(
                F.array_min(_squared_distances(model.anchors)).alias("distance"),
                *SIZE_FEATURES,
            )
            distance, *farthest = distances.orderBy(
                distances.columns, ascending=False
            ).first()
            if distance == 0:
                break
            model = cls._measure(points, [*model.anchors, tuple(farthest)])
        return model

    @classmethod
    def _measure(cls, points: DataFrame, anchors: list[Point]) -> "FlowClusters":
        """Assign points to their nearest anchor and compute cluster sizes and centres, dropping empty clusters."""
        clusters = points.groupBy(_nearest_point_index(anchors).alias("anchor")).agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, SIZE_FEATURES)).alias("centre"),
        )
        cluster_stats = sorted(clusters.collect())
        return cls(
            anchors=[anchors[cluster.anchor] for cluster in cluster_stats],
            centres=[tuple(cluster.centre) for cluster in cluster_stats],
            sizes=[cluster.size for cluster in cluster_stats],
        )

    def assign(self, flows: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and the ``distance`` to that cluster's centre."""
        return (
            flows.withColumns(log_size_features())
            .withColumn("cluster_id", _nearest_point_index(self.anchors))
            .withColumn(
                "distance",
                F.sqrt(F.get(_squared_distances(self.centres), "cluster_id")),
            )
            .drop(*SIZE_FEATURES)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with ``cluster_id``, ``cluster_size`` and the coordinates of its centre."""
        rows = [
            (cluster_id, size, *self.centres[cluster_id])
            for cluster_id, size in enumerate(self.sizes)
        ]
        centre_schema = ", ".join(f"{axis} DOUBLE" for axis in SIZE_FEATURES)
        return create_small_dataframe(
            spark, rows, f"cluster_id INT, cluster_size BIGINT, {centre_schema}"
        )


def _squared_distances(points: list[Point]) -> Column:
    feature_cols = [F.col(axis) for axis in SIZE_FEATURES]
    return F.array([squared_distance(feature_cols, point) for point in points]).cast(
        "array<double>"
    )


def _nearest_point_index(anchors: list[Point]) -> Column:
    distances = _squared_distances(anchors)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
