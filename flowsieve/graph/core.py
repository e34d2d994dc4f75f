"""Compute the k-core by iteratively removing vertices with degree less than k.

Edges are sorted into batches and materialized once, with their endpoint degrees. Each iteration joins in only the
changes since then, and each task cascades removals within its own batches. A task cannot see other tasks' new
removals, so it can only overestimate a degree and never removes a vertex that belongs to the core.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.graph.links import (
    degrees,
    map_edge_batches,
    index_endpoints,
    range_partition_edges,
)
from flowsieve.operators.skew import HotKeys, can_broadcast, lookup_join
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import DoubleBufferedTable, write_scratch_table
from flowsieve.sources.tables import create_small_dataframe

register_pickle_by_value(__name__)


def k_core(edges: DataFrame, k: int = 3) -> DataFrame:
    """Return each ``address`` in the k-core with its ``core_degree`` within the core and its ``total_degree``."""
    spark = edges.sparkSession
    edges = write_scratch_table(edges, "links")
    totals = write_scratch_table(degrees(edges), "degrees")
    hubs = HotKeys.from_counts(totals, ["address"], "degree")
    # Spoofed addresses make up most of the graph and would be pruned immediately, so drop them before batching.
    edges = write_scratch_table(
        _with_degrees(edges, totals.where(F.col("degree") >= k), hubs).select("a", "b"),
        "links",
    )
    active = base_edges = write_scratch_table(
        range_partition_edges(_with_degrees(edges, degrees(edges), hubs)), "runs"
    )

    removed_table = DoubleBufferedTable(spark, "core-removed")
    change_table = DoubleBufferedTable(spark, "core-changes")
    changes = create_small_dataframe(
        spark, [], "address STRING, lost BIGINT, removed BOOLEAN"
    )
    while True:
        removed = removed_table.store(
            map_edge_batches(active, partial(_peel, k=k), "address STRING").distinct()
        )
        if not (size_bytes := _estimate_size_bytes(removed)):
            return (
                degrees(active)
                .toDF("address", "core_degree")
                .join(totals.toDF("address", "total_degree"), "address")
            )
        adjacency = active.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("address", "neighbour")
        )
        decrements = lookup_join(adjacency, removed, ["address"], size_bytes).select(
            "neighbour", F.lit(1), F.lit(False)
        )
        updates = (
            changes.union(decrements)
            .union(removed.select("address", F.lit(0), F.lit(True)))
            .groupBy("address")
        )
        changes = change_table.store(
            updates.agg(
                F.sum("lost").alias("lost"), F.bool_or("removed").alias("removed")
            )
        )
        active = _apply_degree_changes(changes, base_edges)


def _with_degrees(
    edges: DataFrame, vertex_degrees: DataFrame, hubs: HotKeys
) -> DataFrame:
    for side in "ab":
        edges = hubs.join(edges, vertex_degrees.toDF(side, f"degree_{side}"), [side])
    return edges


def _apply_degree_changes(changes: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the edges of removed vertices and decrement degrees, keeping the edges range-partitioned and sorted."""
    size_bytes = _estimate_size_bytes(changes)
    for side in "ab":
        joined = lookup_join(
            edges,
            changes.withColumnRenamed("address", side),
            [side],
            size_bytes,
            "left",
        )
        updated = joined.withColumn(
            f"degree_{side}", F.col(f"degree_{side}") - F.zeroifnull("lost")
        )
        edges = updated.where(~F.col("removed").eqNullSafe(True)).drop(
            "lost", "removed"
        )
    return edges if can_broadcast(changes, size_bytes) else range_partition_edges(edges)


def _estimate_size_bytes(addresses: DataFrame) -> int:
    return addresses.agg(F.sum(F.octet_length("address") + 48)).first()[0] or 0


def _peel(run: pa.Table, k: int) -> pa.Table:
    """Iteratively remove vertices with degree below ``k`` within one edge batch and return their addresses."""
    addresses, a, b = index_endpoints(run)
    degree = np.empty(len(addresses), dtype=np.int64)
    degree[a], degree[b] = run["degree_a"].to_numpy(), run["degree_b"].to_numpy()
    endpoints = np.concatenate([a, b])
    neighbours = np.concatenate([b, a])[np.argsort(endpoints, kind="stable")]
    local_degrees = np.bincount(endpoints)
    end_offsets = np.cumsum(local_degrees)

    removed = degree < k
    frontier = np.flatnonzero(removed)
    while len(frontier):
        sizes = local_degrees[frontier]
        affected = neighbours[
            np.repeat(end_offsets[frontier] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
        np.subtract.at(degree, affected, 1)
        frontier = np.unique(affected[(degree[affected] < k) & ~removed[affected]])
        removed[frontier] = True
    return pa.table({"address": addresses.filter(removed)})
