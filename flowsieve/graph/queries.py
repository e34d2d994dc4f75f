"""Built-in graph queries over a directory of tables (see :mod:`flowsieve.sources.tables`)."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.flows import is_attack
from flowsieve.graph import botnets, overlap, suspicion
from flowsieve.graph.components import connected_components
from flowsieve.graph.core import k_core
from flowsieve.graph.links import build_edges
from flowsieve.sources.tables import read_flows


def attack_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the attack graph to separate unrelated campaigns."""
    return connected_components(
        build_edges(read_flows(spark, data_dir).where(is_attack()))
    )


def attack_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack graph's 3-core: repeat attackers and their targets, without one-off or spoofed addresses."""
    return k_core(build_edges(read_flows(spark, data_dir).where(is_attack())), k=3)


def shared_attacker_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of targets with at least two shared attackers and a Jaccard similarity of at least 0.1."""
    return overlap.shared_attacker_targets(read_flows(spark, data_dir))


def suspicion_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address with ten iterations of personalized PageRank seeded from known attack sources."""
    return suspicion.suspicion_rank(read_flows(spark, data_dir))


def botnet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each attack source to a likely botnet based on shared targets, timing and technique."""
    return botnets.botnet_communities(read_flows(spark, data_dir))
