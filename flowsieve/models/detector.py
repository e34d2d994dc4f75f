"""A supervised attack detector: a random forest over flow patterns (see :mod:`flowsieve.models.features`)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import flow_date
from flowsieve.functions.numbers import clamp, total
from flowsieve.models.features import PATTERN, count_flows_by_pattern
from flowsieve.operators.tasks import run_concurrently
from flowsieve.sources.scratch import checkpoint

THRESHOLD_PERCENTS = tuple(range(10, 100, 10))


@dataclass(frozen=True)
class AttackDetector:
    """A preprocessing and random forest pipeline. A flow's score is the mean attack rate of the leaves it reaches."""

    model: PipelineModel

    @classmethod
    def train(cls, flows: DataFrame) -> "AttackDetector":
        """Train on all flows with a valid label, scanning them once."""
        return cls.from_counts(count_flows_by_pattern(flows))

    @classmethod
    def from_counts(
        cls, counts: DataFrame, n_trees: int = 12, max_depth: int = 8, seed: int = 0
    ) -> "AttackDetector":
        """Train on the output of :func:`count_flows_by_pattern`. If it is empty, every flow will score 0.

        Regressing on each pattern's attack rate, weighted by flow count, gives the same splits as individual flows.
        """
        bin_exprs = ", ".join(f"{expr} AS {name}" for name, expr in PATTERN.items())
        preprocessor = SQLTransformer(statement=f"SELECT *, {bin_exprs} FROM __THIS__")
        n_flows = F.sum("attacks") + F.sum("benign")
        attack_rate = F.sum("attacks") / n_flows
        examples = checkpoint(
            counts.groupBy(*PATTERN).agg(
                n_flows.alias("flows"), attack_rate.alias("attack_share")
            )
        )
        if examples.isEmpty():
            constant_scorer = SQLTransformer(
                statement="SELECT *, 0d AS attack_score FROM __THIS__"
            )
            return cls(PipelineModel([preprocessor, constant_scorer]))
        assembler = VectorAssembler(inputCols=list(PATTERN), outputCol="_features")
        # Bootstrapping would drop entire patterns from a tree, regardless of how many flows they represent.
        forest = RandomForestRegressor(
            featuresCol="_features",
            labelCol="attack_share",
            weightCol="flows",
            predictionCol="attack_score",
            bootstrap=False,
            numTrees=n_trees,
            maxDepth=max_depth,
            seed=seed,
        )
        return cls(
            PipelineModel(
                [preprocessor, assembler, forest.fit(assembler.transform(examples))]
            )
        )

    @classmethod
    def load(cls, path: str) -> "AttackDetector":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the detector to ``path``, which must not already exist."""
        self.model.save(path)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``attack_score`` (0 to 1) to a batch or streaming DataFrame. Rows with missing values are also scored."""
        return self.score_patterns(self.with_pattern(flows)).drop(*PATTERN)

    def with_pattern(self, flows: DataFrame) -> DataFrame:
        """Add the bin columns using the preprocessing this detector was trained with."""
        return self.model.stages[0].transform(flows)

    def score_patterns(self, patterns: DataFrame) -> DataFrame:
        """Add ``attack_score`` to rows that are already binned."""
        scored = (
            PipelineModel(self.model.stages[1:]).transform(patterns).drop("_features")
        )
        # Rounding error in the weighted sums can push a leaf's attack rate slightly outside [0, 1].
        return scored.withColumn("attack_score", clamp("attack_score", 0, 1))


def classify(
    flows: DataFrame, detector: AttackDetector, threshold: float = 0.5
) -> DataFrame:
    """Return ``row_idx``, ``label``, ``attack_score`` and ``predicted_attack`` for each flow."""
    scores = detector.score(flows).select("row_idx", "label", "attack_score")
    return scores.withColumn("predicted_attack", F.col("attack_score") >= threshold)


def backtest(
    flows: DataFrame,
    dates: Sequence[date],
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count true and false positives per date and threshold, using a detector trained on all earlier flows.

    The flows are scanned once, and their daily pattern counts are reused for all training and evaluation.
    """
    daily_counts = checkpoint(count_flows_by_pattern(flows, flow_date()))

    def build_metrics(threshold_pct: int) -> Column:
        is_flagged = F.col("attack_score") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            total("attacks").alias("attack_flows"),
            total("benign").alias("benign_flows"),
            total("attacks", where=is_flagged).alias("caught_attacks"),
            total("benign", where=is_flagged).alias("false_alarms"),
        )

    metrics = F.array(*map(build_metrics, percents)).alias("outcomes")

    def evaluate_day(day: date) -> DataFrame:
        detector = AttackDetector.from_counts(
            daily_counts.where(F.col("flow_date") < day)
        )
        scored = detector.score_patterns(daily_counts.where(F.col("flow_date") == day))
        return scored.agg(metrics).select(
            F.lit(day).alias("flow_date"), F.inline("outcomes")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            flows.sparkSession, [partial(evaluate_day, day) for day in dates]
        ),
    )
