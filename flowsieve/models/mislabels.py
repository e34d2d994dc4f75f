"""Find labels that disagree with nearly all similar flows, so they can be reviewed before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.models.features import PATTERN, count_flows_by_pattern, pattern_columns
from flowsieve.operators.skew import lookup_join
from flowsieve.schema import ATTACK_LABEL, BENIGN_LABEL
from flowsieve.sources.scratch import write_scratch_table

_BYTES_PER_PATTERN = 160


def find_suspected_mislabels(flows: DataFrame, min_odds: float = 20) -> DataFrame:
    """Return flows whose label is outnumbered by at least ``min_odds`` to one within their pattern.

    Each row contains ``row_idx``, ``label``, ``suggested_label``, and the pattern's ``agreeing_flows`` (including the
    flow itself) and ``contradicting_flows`` counts.
    """
    if min_odds <= 1:
        raise ValueError("min_odds must be above 1")
    is_attack_majority = F.col("attacks") > F.col("benign")
    minority_labels = count_flows_by_pattern(flows).select(
        *PATTERN,
        F.when(is_attack_majority, BENIGN_LABEL).otherwise(ATTACK_LABEL).alias("label"),
        F.when(is_attack_majority, ATTACK_LABEL)
        .otherwise(BENIGN_LABEL)
        .alias("suggested_label"),
        F.least("attacks", "benign").alias("agreeing_flows"),
        F.greatest("attacks", "benign").alias("contradicting_flows"),
    )
    meets_min_odds = F.try_divide("contradicting_flows", "agreeing_flows") >= min_odds
    suspect_labels = write_scratch_table(
        minority_labels.where(meets_min_odds), "doubted-patterns"
    )
    binned = flows.select("row_idx", "label", *pattern_columns())
    mislabels = lookup_join(
        binned,
        suspect_labels,
        ["label", *PATTERN],
        suspect_labels.count() * _BYTES_PER_PATTERN,
    )
    return mislabels.select(
        "row_idx", "label", "suggested_label", "agreeing_flows", "contradicting_flows"
    )
