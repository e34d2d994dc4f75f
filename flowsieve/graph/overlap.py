"""Find pairs of targets with overlapping attack sources using an exact set-similarity join.

A self-join on source is quadratic for a source that attacks every target. Prefix filtering (Chaudhuri, Ganti and
Kaushik, ICDE 2006) avoids this with no false negatives. If the smaller target of a pair must share n sources, at
least one lies outside its n - 1 most frequent. So only its rare sources generate candidate pairs, and its frequent
sources are looked up only for those candidates. Small targets store their sources in an array column, so pairs of
them are verified during the join and dropped before any shuffle if their overlap is too small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import is_attack
from flowsieve.operators.ordered import GroupList, GroupSum, OrderedGroups, RunningSum
from flowsieve.operators.skew import HotKeys, salted_join
from flowsieve.sources.scratch import checkpoint

SMALL_TARGET_SOURCES = 32

_PAIR_COLUMNS = ("target", "partner", "size", "partner_size")


def shared_attacker_targets(
    flows: DataFrame, min_jaccard: float = 0.1, min_shared: int = 2
) -> DataFrame:
    """Return pairs ``target_a < target_b`` with their source counts, ``shared_sources`` and ``jaccard`` similarity."""
    size = F.col("size")
    partner_size = F.col("partner_size")
    shared = F.col("shared")

    def get_min_overlap(combined_size: Column) -> Column:
        """Return the minimum overlap for a pair to qualify, never overestimating due to floating-point error."""
        return F.greatest(
            F.lit(min_shared),
            F.ceil(combined_size * (min_jaccard / (1 + min_jaccard)) - 1e-6),
        )

    attacks = _rank_sources(flows).withColumn(
        "held_back", get_min_overlap(size + size) - 1
    )
    is_rare = F.col("place") <= size - F.col("held_back")
    candidates = checkpoint(
        _generate_candidate_pairs(
            attacks.where(is_rare), attacks, get_min_overlap(size + partner_size)
        )
    )
    large_pairs = _add_frequent_source_overlap(
        candidates.where(~_is_small_pair()), attacks.where(~is_rare), attacks
    )
    pairs = candidates.where(_is_small_pair()).unionByName(large_pairs)

    in_order = F.col("target") < F.col("partner")
    jaccard = shared / (size + partner_size - shared)
    return pairs.where((shared >= min_shared) & (jaccard >= min_jaccard)).select(
        F.least("target", "partner").alias("target_a"),
        F.greatest("target", "partner").alias("target_b"),
        F.when(in_order, size).otherwise(partner_size).alias("sources_a"),
        F.when(in_order, partner_size).otherwise(size).alias("sources_b"),
        shared.alias("shared_sources"),
        jaccard.alias("jaccard"),
    )


def _rank_sources(flows: DataFrame) -> DataFrame:
    """Rank each ``source`` of a ``target`` by ``reach`` (its target count), storing the rank in ``place``.

    Single-target sources cannot be shared, so they are dropped after being counted in the target's ``size``.
    For small targets, every row lists all remaining ``sources``; for other targets that array is empty.
    """
    attacks = flows.where(is_attack() & all_not_null("src_ip", "dst_ip"))
    attacks = checkpoint(
        attacks.select("src_ip", "dst_ip").toDF("source", "target").distinct()
    )
    source_frequencies = (
        attacks.groupBy("source")
        .agg(F.count("*").alias("reach"))
        .where(F.col("reach") > 1)
    )
    source_counts = (
        salted_join(attacks, source_frequencies, ["source"], "left")
        .groupBy(
            "target",
            "reach",
            F.when(all_not_null("reach"), F.col("source")).alias("source"),
        )
        .count()
    )
    ranked = OrderedGroups.of(
        source_counts, ["target"], ["reach", "source"]
    ).with_windows(place=RunningSum("count"), size=GroupSum("count"))
    with_sources = ranked.with_windows(
        sources=GroupList(
            F.when(F.col("size") <= SMALL_TARGET_SOURCES, F.col("source"))
        )
    )
    return checkpoint(with_sources.rows.where(all_not_null("reach")).drop("count"))


def _is_small_pair() -> Column:
    return F.col("partner_size") <= SMALL_TARGET_SOURCES


def _generate_candidate_pairs(
    rare_sources: DataFrame, attacks: DataFrame, min_overlap: Column
) -> DataFrame:
    """Pair each ``target`` with every ``partner`` of equal or greater size that could reach ``min_overlap``.

    ``shared`` is the full overlap for two small targets, and otherwise counts only the target's rare sources.
    """
    partners = attacks.select("source", "target", "size", "sources").toDF(
        "source", "partner", "partner_size", "partner_sources"
    )
    overlap = F.when(
        _is_small_pair(), F.size(F.array_intersect("sources", "partner_sources"))
    )
    pair_counts = rare_sources.groupBy("source").agg(F.sum("reach").alias("pairs"))
    return (
        HotKeys.from_counts(pair_counts, ["source"], "pairs")
        .join(partners, rare_sources.drop("reach", "place"), ["source"])
        .where(F.struct("size", "target") < F.struct("partner_size", "partner"))
        .where(~_is_small_pair() | (overlap >= min_overlap))
        .groupBy(*_PAIR_COLUMNS, "held_back")
        .agg(F.coalesce(F.max(overlap), F.count("*")).alias("shared"))
        .where(F.col("shared") + F.col("held_back") >= min_overlap)
        .drop("held_back")
    )


def _add_frequent_source_overlap(
    pairs: DataFrame, frequent_sources: DataFrame, attacks: DataFrame
) -> DataFrame:
    """Increment ``shared`` for each of the target's frequent sources that also attacks the partner."""
    matches = (
        salted_join(
            pairs.select(*_PAIR_COLUMNS),
            frequent_sources.select("target", "source"),
            ["target"],
        )
        .join(
            attacks.select(F.col("target").alias("partner"), "source"),
            ["partner", "source"],
        )
        .select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    )
    return (
        pairs.unionByName(matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
