"""Personalised PageRank from known attack sources over the whole traffic graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import is_true
from flowsieve.functions.flows import is_attack
from flowsieve.operators.skew import HotKeys
from flowsieve.operators.tasks import cached
from flowsieve.sources.scratch import DoubleBufferedTable, write_scratch_table

_CHECKPOINT_INTERVAL = 5


def suspicion_rank(
    flows: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return ``is_seed`` and the PageRank ``score`` after ``steps`` iterations for each ``address`` with an edge.

    Seeds are addresses that sent an attack flow, and they share an initial score of 1. In each iteration, every
    address distributes a ``damping`` fraction of its score evenly among its neighbours, and the rest teleports to the
    seeds. Edges are partitioned once; only scores are shuffled after that.
    """
    edges = write_scratch_table(_build_bidirectional_edges(flows), "arcs")
    nodes = write_scratch_table(
        edges.groupBy("address").agg(
            F.count("*").alias("degree"), F.bool_or("attacked").alias("is_seed")
        ),
        "nodes",
    )
    initial_score = F.when(
        F.col("is_seed"), 1 / max(nodes.where("is_seed").count(), 1)
    ).otherwise(0.0)
    restart = nodes.withColumn("score", initial_score * (1 - damping))
    contribution = (F.col("score") * damping / F.col("degree")).alias("score")
    agg_exprs = [
        F.max("degree").alias("degree"),
        F.bool_or("is_seed").alias("is_seed"),
        F.sum("score").alias("score"),
    ]

    hot_keys = HotKeys.from_counts(nodes, ["address"], "degree")
    join_keys = hot_keys.salted(["address"])
    salted_edges = (
        hot_keys.scatter(edges.drop("attacked"), ["address"])
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    scores = nodes.withColumn("score", initial_score)
    checkpoint = DoubleBufferedTable(flows.sparkSession, "scores")
    with cached(salted_edges):
        for step in range(1, steps + 1):
            outgoing = salted_edges.join(
                hot_keys.replicate(scores.select("address", contribution), ["address"]),
                join_keys,
            )
            incoming = outgoing.select(F.col("neighbour").alias("address"), "score")
            scores = (
                restart.unionByName(incoming, allowMissingColumns=True)
                .groupBy("address")
                .agg(*agg_exprs)
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                scores = checkpoint.store(scores)
    return scores.select("address", "is_seed", "score")


def _build_bidirectional_edges(flows: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``attacked`` set if ``address`` attacked ``neighbour``."""
    is_forward = F.col("onward")
    source = F.col("src_ip")
    target = F.col("dst_ip")
    return (
        flows.where(source != target)
        .withColumn("onward", F.explode(F.lit([True, False])))
        .groupBy(
            F.when(is_forward, source).otherwise(target).alias("address"),
            F.when(is_forward, target).otherwise(source).alias("neighbour"),
        )
        .agg(F.bool_or(is_forward & is_true(is_attack())).alias("attacked"))
    )
