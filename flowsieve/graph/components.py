"""Connected components by iterative graph contraction.

Each task runs union-find on its batch of edges and picks a root for each local component. A vertex assigned
different roots in different batches connects those roots, and these edges form the next, smaller graph. Roots are
chosen by a hash that is reseeded every iteration, so even a long path shrinks by a constant factor each time, and
a hub of any degree produces only one row per batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import integer_divide
from flowsieve.graph.links import map_sorted_edge_batches, index_endpoints
from flowsieve.operators.skew import salted_join
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import write_scratch_table

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``address`` with its component's ID (the smallest address), vertex count and edge count."""
    is_merged = F.col("root") == F.col("parent")
    levels = [_contract(edges, seed=0)]
    while not (unmerged := levels[-1].where(~is_merged)).isEmpty():
        levels.append(
            _contract(
                unmerged.select("root", "parent").toDF("a", "b").distinct(),
                seed=len(levels),
            )
        )

    # Walk the contraction levels in reverse, pointing each vertex at its parent's final root.
    *earlier_levels, members = (
        level.where(is_merged).select("address", "parent", "degree") for level in levels
    )
    for parents in reversed(earlier_levels):
        grandparents = members.select("address", "parent").toDF("parent", "grandparent")
        joined = salted_join(parents, grandparents, ["parent"], "left")
        members = write_scratch_table(
            joined.select(
                "address", F.coalesce("grandparent", "parent").alias("parent"), "degree"
            ),
            "members",
        )

    components = members.groupBy("parent").agg(
        F.min("address").alias("component_id"),
        F.count("*").alias("component_size"),
        integer_divide(F.sum("degree"), 2).alias("component_links"),
    )
    return salted_join(members.drop("degree"), components, ["parent"]).drop("parent")


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per address and local ``root``, with its ``degree`` and the root chosen as its ``parent``."""
    hashed_edges = edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), side).alias(f"lot_{side}") for side in "ab")
    )
    roots = map_sorted_edge_batches(
        hashed_edges, _find_local_roots, "address STRING, root STRING, degree BIGINT"
    )
    by_address = Window.partitionBy("address")
    min_hash_root = F.min_by("root", F.struct(F.xxhash64(F.lit(seed), "root"), "root"))
    parents = roots.withColumns(
        {
            "parent": min_hash_root.over(by_address),
            "degree": F.sum("degree").over(by_address),
        }
    )
    return write_scratch_table(parents.distinct(), "contraction")


def _find_local_roots(run: pa.Table) -> pa.Table:
    """Run union-find on one batch of edges. The address with the lowest hash is the root of its set."""
    addresses, a, b = index_endpoints(run)
    hashes = np.empty(len(addresses), dtype=np.int64)
    hashes[a], hashes[b] = run["lot_a"].to_numpy(), run["lot_b"].to_numpy()
    hash_order = np.argsort(hashes, kind="stable")
    rank = np.argsort(hash_order)
    a, b = rank[a], rank[b]
    degree = np.bincount(np.concatenate([a, b]))

    root = np.arange(len(addresses))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return pa.table(
        {
            "address": addresses.take(hash_order),
            "root": addresses.take(hash_order[root]),
            "degree": degree,
        }
    )
