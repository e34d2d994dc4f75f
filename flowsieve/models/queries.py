"""Predefined model queries over a directory of tables (see :mod:`flowsieve.sources.tables`).

The default dates assume a two-week export that ends on 16 March 2025; override them for any other period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_attack
from flowsieve.functions.times import midnight
from flowsieve.models import forecast, mislabels, neighbours
from flowsieve.models.anomalies import BenignProfile
from flowsieve.models.clusters import FlowClusters
from flowsieve.models.detector import AttackDetector, backtest, classify
from flowsieve.models.explanations import explain_detections, typical_benign_pattern
from flowsieve.models.features import count_flows_by_pattern
from flowsieve.models.principal_components import PrincipalComponents
from flowsieve.sources.layers import read_layer, write_layer
from flowsieve.sources.scratch import checkpoint, new_folder
from flowsieve.sources.tables import read_flows, read_table

EXPORT_START = date(2025, 3, 3)
SCORING_START = date(2025, 3, 13)
FORECAST_START = date(2025, 3, 15)
BACKTEST_DATES = (date(2025, 3, 14), date(2025, 3, 15), date(2025, 3, 16))


def attack_classifier(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START
) -> DataFrame:
    """Train and save a detector on flows before ``score_from``, reload it to score the rest, and write the scores."""
    training_flows, scoring_flows = _split_by_date(
        read_flows(spark, data_dir), score_from
    )
    output_dir = new_folder(spark, "classifier")
    AttackDetector.train(training_flows).save(f"{output_dir}/model")
    write_layer(
        classify(scoring_flows, AttackDetector.load(f"{output_dir}/model")),
        f"{output_dir}/scores",
        "parquet",
    )
    return read_layer(spark, f"{output_dir}/scores")


def detector_backtest(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKTEST_DATES
) -> DataFrame:
    """Compare true and false positives for a detector retrained the night before each date."""
    return backtest(read_flows(spark, data_dir), dates)


def detection_explanations(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START
) -> DataFrame:
    """Train on flows before ``score_from`` and return the top three contributing features of each later detection."""
    training_flows, scoring_flows = _split_by_date(
        read_flows(spark, data_dir), score_from
    )
    pattern_counts = checkpoint(count_flows_by_pattern(training_flows))
    return explain_detections(
        scoring_flows,
        AttackDetector.from_counts(pattern_counts),
        typical_benign_pattern(pattern_counts),
    )


def benign_anomaly_scores(
    spark: SparkSession, data_dir: str, score_from: date = SCORING_START
) -> DataFrame:
    """Compute anomaly scores for flows from ``score_from`` onwards, using earlier benign flows as the baseline."""
    training_flows, scoring_flows = _split_by_date(
        read_flows(spark, data_dir), score_from
    )
    return (
        BenignProfile.learn(training_flows)
        .score(scoring_flows)
        .select("row_idx", "label", "anomaly_score", "is_anomaly")
    )


def attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters to the attack flows, write their centroids and sizes, and return the cluster assignments."""
    attacks = read_flows(spark, data_dir).where(is_attack())
    model = FlowClusters.fit(attacks, clusters=5)
    write_layer(model.describe(spark), f"{new_folder(spark, 'clusters')}/centres")
    return model.assign(attacks).select("row_idx", "cluster_id", "distance")


def nearest_labelled_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a label for each flow without a valid one."""
    return neighbours.nearest_labelled_flow(read_flows(spark, data_dir))


def suspected_mislabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows whose label is outnumbered twenty to one among flows with matching features."""
    return mislabels.find_suspected_mislabels(read_flows(spark, data_dir))


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten principal components to the wide export, write weights and scores, and return the explained variance."""
    probe_flows = read_table(spark, data_dir, "probe_flows")
    pca = PrincipalComponents.fit(probe_flows, components=10)
    output_dir = new_folder(spark, "components")
    write_layer(pca.column_weights(spark), f"{output_dir}/weights", "parquet")
    write_layer(pca.scores(probe_flows, "record_no"), f"{output_dir}/scores", "parquet")
    return pca.explained_variation(spark)


def benign_load_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = EXPORT_START,
    forecast_from: date = FORECAST_START,
) -> DataFrame:
    """Return forecast and actual hourly benign flow counts over a two-day horizon."""
    return forecast.benign_load_forecast(
        read_flows(spark, data_dir), train_from, forecast_from
    )


def _split_by_date(flows: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("started_at") < midnight(cutoff_date)
    return flows.where(is_before_cutoff), flows.where(~is_before_cutoff)
