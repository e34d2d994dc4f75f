"""Build undirected edges between addresses and process them in bounded batches within each partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_RUN = 1_000_000


def build_edges(flows: DataFrame) -> DataFrame:
    """Return distinct undirected edges ``(a, b)``, excluding self-loops. ``b`` is always a flow destination."""
    source, target, low, high, ascending = map(
        F.col, ("src_ip", "dst_ip", "low", "high", "rising")
    )
    return (
        flows.where(source != target)
        .groupBy(
            F.least(source, target).alias("low"),
            F.greatest(source, target).alias("high"),
        )
        .agg(F.bool_or(source < target).alias("rising"))
        .select(
            F.when(ascending, low).otherwise(high).alias("a"),
            F.when(ascending, high).otherwise(low).alias("b"),
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` (edge count) of each ``address``."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("address"))
    return endpoints.groupBy("address").agg(F.count("*").alias("degree"))


def range_partition_edges(edges: DataFrame) -> DataFrame:
    """Co-locate edges with the same or adjacent targets so that each task can make more progress locally.

    Range partitioning and sorting also split a hub of any degree into even batches and make batching reproducible.
    """
    return edges.repartitionByRange("b", "a").sortWithinPartitions("b", "a")


def map_sorted_edge_batches(
    edges: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to sorted batches of about one million edges each."""
    return map_edge_batches(range_partition_edges(edges), func, schema)


def map_edge_batches(
    edges: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Like :func:`map_sorted_edge_batches`, but process the edges in their existing order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= LINKS_PER_RUN:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer, num_rows = [], 0
        if num_rows:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return edges.mapInArrow(process_partition, schema)


def index_endpoints(run: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode an edge batch, returning its distinct addresses and the indices of both endpoints."""
    endpoints = pa.concat_arrays(
        [*run["a"].chunks, *run["b"].chunks]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, a, b
