"""Feature attribution for flows flagged by the attack detector.

Starting from a typical benign flow as the baseline, features are set to the flagged flow's values one at a time, and
each score change is attributed to that feature. Averaging over one ordering and its reverse estimates Shapley values
(Štrumbelj and Kononenko, 2014). A flow's contributions sum exactly to its score minus the baseline score.
Contributions are computed once per distinct pattern, regardless of how many flows share it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import finite
from flowsieve.models.detector import AttackDetector
from flowsieve.models.features import FEATURES, PATTERN
from flowsieve.operators.measures import column_name
from flowsieve.operators.skew import lookup_join
from flowsieve.sources.scratch import checkpoint, write_scratch_table

type Pattern = Mapping[str, int]

_BYTES_PER_EXPLANATION = 512


def typical_benign_pattern(counts: DataFrame) -> Pattern:
    """Return the pattern whose benign count exceeds its attack count by the largest margin."""
    margins = counts.groupBy(*PATTERN).agg(
        (F.sum("benign") - F.sum("attacks")).alias("lead")
    )
    top_pattern = margins.orderBy("lead", *PATTERN, ascending=False).first()
    return {name: top_pattern[name] if top_pattern else 0 for name in PATTERN}


def explain_detections(
    flows: DataFrame,
    detector: AttackDetector,
    baseline: Pattern,
    reasons: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the top ``reasons`` features for each flagged flow, ranked by ``contribution`` to its ``attack_score``.

    Each row includes the feature name (``measure``), its ``reason_rank`` and its ``flow_value`` (null if missing).
    """
    values = F.array(
        *(finite(F.expr(feature.value).cast("double")) for feature in FEATURES.values())
    )
    binned = detector.with_pattern(flows).select(
        "row_idx", *PATTERN, values.alias("flow_values")
    )
    patterns = checkpoint(binned.select(*PATTERN).distinct())
    flagged = detector.score_patterns(patterns).where(
        F.col("attack_score") >= threshold
    )
    contributions = _add_feature_contributions(
        flagged.select(*PATTERN), detector, baseline
    )
    top_contributions = F.slice(F.sort_array("credits", asc=False), 1, reasons)
    explanations = write_scratch_table(
        contributions.withColumn("credits", top_contributions), "explanations"
    )
    return (
        lookup_join(
            binned,
            explanations,
            list(PATTERN),
            explanations.count() * _BYTES_PER_EXPLANATION,
        )
        .select(
            "row_idx",
            "attack_score",
            "flow_values",
            F.posexplode("credits").alias("place", "reason"),
        )
        .select(
            "row_idx",
            "attack_score",
            (F.col("place") + 1).alias("reason_rank"),
            column_name("reason.measure_no", list(FEATURES)).alias("measure"),
            F.get("flow_values", "reason.measure_no").alias("flow_value"),
            "reason.contribution",
        )
    )


def _add_feature_contributions(
    patterns: DataFrame, detector: AttackDetector, baseline: Pattern
) -> DataFrame:
    """Add ``attack_score`` and ``credits``, an array of per-feature contributions, to distinct patterns."""
    n_features, step = len(PATTERN), F.col("blend")
    # Steps 0 to n_features replace the baseline's bins with the pattern's one by one; the rest revert them in order.
    steps = list(range(2 * n_features + 1))
    perturbed_bins = {
        name: F.when(
            step.between(index + 1, index + n_features), F.col(name)
        ).otherwise(baseline[name])
        for index, name in enumerate(PATTERN)
    }
    pattern_steps = patterns.select(
        "*", F.struct(*PATTERN).alias("own"), F.explode(F.lit(steps)).alias("blend")
    )
    scores = [F.max(F.when(step == index, F.col("attack_score"))) for index in steps]

    def attribute(index: int) -> Column:
        forward_delta = scores[index + 1] - scores[index]
        reverse_delta = scores[n_features + index] - scores[n_features + index + 1]
        return F.struct(
            ((forward_delta + reverse_delta) / 2).alias("contribution"),
            F.lit(index).alias("measure_no"),
        )

    return (
        detector.score_patterns(pattern_steps.withColumns(perturbed_bins))
        .groupBy("own")
        .agg(
            scores[n_features].alias("attack_score"),
            F.array(*map(attribute, range(n_features))).alias("credits"),
        )
        .select("own.*", "attack_score", "credits")
    )
