"""Detect likely botnets using label propagation on the bipartite graph of attack sources and strikes.

A strike is one attack vector used in one episode against one target, so sources that share a strike match on
target, timing and technique. Sources and strikes alternately adopt the most common label among their neighbours.
This avoids pairwise comparison of sources. Unlike in connected components, a single host shared by two botnets is
outvoted and does not merge them.

Iteration stops when no strike label changes. Convergence is guaranteed: a source update never reduces the number
of source-strike pairs with matching labels, and a strike changes label only if that number increases.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import attack_vector, is_attack
from flowsieve.operators.episodes import EPISODE_GAP_SECONDS, assign_episodes
from flowsieve.operators.skew import HotKeys, salted_join
from flowsieve.sources.scratch import (
    DoubleBufferedTable,
    checkpoint,
    write_scratch_table,
)

# Vote weight of a strike's current label: changing the label requires at least two sources.
_CURRENT_LABEL_WEIGHT = 1.5


def botnet_communities(
    flows: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Assign each attack source to a community, returning one row per source.

    ``community_id`` is the community's most active member and ``community_size`` is its member count.
    ``strikes`` counts the source's strikes and ``loyalty`` is the fraction of them that belong to its community.
    A source seen in only one strike, as is typical of spoofed addresses, joins its community but does not vote.
    A source whose attacks all lack a target or timestamp has no strikes and forms a singleton with null ``loyalty``.
    """
    edges = _Hits.of(flows, gap_seconds)
    voting_edges = edges.of_repeaters()
    label_table = DoubleBufferedTable(flows.sparkSession, "strike-labels")
    labels = edges.rows.select("strike", F.col("strike").alias("label")).distinct()
    while True:
        updates = label_table.store(
            voting_edges.next_labels(labels).join(
                labels.toDF("strike", "old_label"), "strike"
            )
        )
        labels = updates.drop("old_label")
        if updates.where(F.col("label") != F.col("old_label")).isEmpty():
            break

    sources = checkpoint(edges.source_labels(labels))
    communities = sources.groupBy("label").agg(
        _top_voted_value("src_ip").alias("community_id"),
        F.count("*").alias("community_size"),
    )
    assignments = salted_join(sources, communities, ["label"]).select(
        "src_ip",
        "community_id",
        "community_size",
        F.col("all_votes").alias("strikes"),
        (F.col("votes") / F.col("all_votes")).alias("loyalty"),
    )
    incomplete_flows = flows.where(
        is_attack() & all_not_null("src_ip") & ~all_not_null("dst_ip", "started_at")
    )
    singletons = (
        incomplete_flows.select("src_ip")
        .distinct()
        .join(sources, "src_ip", "left_anti")
    )
    singleton_columns = {
        "community_id": F.col("src_ip"),
        "community_size": F.lit(1),
        "strikes": F.lit(0),
    }
    return assignments.unionByName(
        singletons.withColumns(singleton_columns), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _Hits:
    """Bipartite edges between ``src_ip`` and ``strike``, with the hot keys of each column."""

    rows: DataFrame
    busy_sources: HotKeys
    big_strikes: HotKeys

    @classmethod
    def of(cls, flows: DataFrame, gap_seconds: int) -> "_Hits":
        episode_flows = assign_episodes(
            flows, gap_seconds, "src_ip", attack_vector()
        ).where(all_not_null("src_ip"))
        strike_id = F.concat_ws(
            " ", F.col("episode_start").cast("string"), "attack_vector", "dst_ip"
        )
        edges = write_scratch_table(
            episode_flows.select("src_ip", strike_id.alias("strike")).distinct(),
            "strikes",
        )
        return cls(
            edges, HotKeys.find(edges, ["src_ip"]), HotKeys.find(edges, ["strike"])
        )

    def of_repeaters(self) -> "_Hits":
        repeat_sources = (
            self.rows.groupBy("src_ip")
            .count()
            .where(F.col("count") > 1)
            .select("src_ip")
        )
        edges = self.busy_sources.join(self.rows, repeat_sources, ["src_ip"])
        return replace(self, rows=write_scratch_table(edges, "repeaters"))

    def source_labels(self, strike_labels: DataFrame) -> DataFrame:
        votes = self.big_strikes.join(self.rows, strike_labels, ["strike"]).withColumn(
            "vote", F.lit(1)
        )
        return _select_plurality_label(votes, "src_ip")

    def next_labels(self, strike_labels: DataFrame) -> DataFrame:
        source_votes = self.busy_sources.join(
            self.rows, self.source_labels(strike_labels), ["src_ip"]
        )
        current_label_votes = strike_labels.withColumn(
            "vote", F.lit(_CURRENT_LABEL_WEIGHT)
        )
        votes = current_label_votes.union(
            source_votes.select("strike", "label", F.lit(1.0))
        )
        return _select_plurality_label(votes, "strike").select("strike", "label")


def _select_plurality_label(votes: DataFrame, key: str) -> DataFrame:
    """Return the top ``label`` per key, with its ``votes`` out of ``all_votes``. Ties go to the oldest strike's label."""
    vote_totals = votes.groupBy(key, "label").agg(F.sum("vote").alias("votes"))
    return vote_totals.groupBy(key).agg(
        _top_voted_value("label").alias("label"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("all_votes"),
    )


def _top_voted_value(column_name: str) -> Column:
    """Return the column's value from the row with the most ``votes``, breaking ties by smallest value."""
    return F.min(F.struct(F.negative("votes"), column_name))[column_name]
