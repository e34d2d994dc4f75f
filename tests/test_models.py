"""Test model accuracy on held-out flows, agreement with brute-force results, and edge-case handling."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.functions.flows import SIZE_MEASURES
from flowsieve.models import queries
from flowsieve.models.anomalies import BenignProfile
from flowsieve.models.clusters import FlowClusters
from flowsieve.models.detector import AttackDetector, backtest
from flowsieve.models.explanations import explain_detections, typical_benign_pattern
from flowsieve.models.features import FEATURES, count_flows_by_pattern, pattern_columns
from flowsieve.models.forecast import benign_load_forecast
from flowsieve.models.mislabels import find_suspected_mislabels
from flowsieve.models.neighbours import (
    ABSOLUTE_TOLERANCE,
    RELATIVE_TOLERANCE,
    nearest_labelled_flow,
)
from flowsieve.models.principal_components import PrincipalComponents
from flowsieve.schema import FLOW_COLUMNS
from flowsieve.sources.layers import read_layer
from flowsieve.sources.tables import read_flows, read_table
from tests.support import (
    NOON,
    area_under_curve,
    assert_same_rows,
    make_flows_df,
    collect_rows,
)

LABELS = ["ddos", "Benign"]


def get_log_size_features(flows_pdf):
    return np.log1p(
        flows_pdf[list(SIZE_MEASURES)].astype(float).fillna(0).clip(lower=0).to_numpy()
    )


def test_detector_identifies_held_out_attacks(spark, sample_dir):
    scores = queries.attack_classifier(spark, sample_dir).toPandas()
    assert (
        len(scores)
        == read_flows(spark, sample_dir).where("started_at >= '2025-03-13'").count()
    )
    assert scores.attack_score.between(0, 1).all()
    assert (scores.predicted_attack == (scores.attack_score >= 0.5)).all()
    assert area_under_curve(scores, "attack_score") > 0.95


def test_detector_save_and_load_preserves_scores_on_edge_cases(
    spark, odd_dir, tmp_path
):
    flows_df = read_flows(spark, odd_dir).union(
        make_flows_df(spark, dict.fromkeys(FLOW_COLUMNS) | {"row_idx": -1})
    )
    detector = AttackDetector.train(flows_df)
    detector.save(str(tmp_path / "model"))
    scored_df = AttackDetector.load(str(tmp_path / "model")).score(flows_df)
    assert scored_df.columns == [*flows_df.columns, "attack_score"]
    assert scored_df.where("attack_score BETWEEN 0 AND 1").count() == flows_df.count()
    assert_same_rows(scored_df, detector.score(flows_df))


def test_backtest_recall_far_exceeds_false_positive_rate(spark, sample_dir):
    metrics = (
        queries.detector_backtest(spark, sample_dir)
        .toPandas()
        .sort_values("threshold_pct")
    )
    assert len(metrics) == 27
    for _, day_metrics in metrics.groupby("flow_date"):
        assert (
            day_metrics.caught_attacks.is_monotonic_decreasing
            and day_metrics.false_alarms.is_monotonic_decreasing
        )
    totals = metrics[metrics.threshold_pct == 50].sum(numeric_only=True)
    assert (
        totals.caught_attacks / totals.attack_flows
        - totals.false_alarms / totals.benign_flows
        > 0.8
    )


def test_backtest_excludes_scored_day_from_training(spark):
    day1, day2, day3 = (NOON + timedelta(days=offset) for offset in range(3))
    flows_df = make_flows_df(
        spark, {}, *[{"label": "Benign", "started_at": ts} for ts in (day2, None)] * 9
    )
    metrics_df = backtest(
        flows_df, [day1.date(), day2.date(), day3.date()], percents=[50]
    )
    expected = [
        (day1.date(), 50, 1, 0, 0, 0),
        (day2.date(), 50, 0, 9, 0, 9),
        (day3.date(), 50, 0, 0, 0, 0),
    ]
    assert_same_rows(metrics_df, expected)


def test_explanation_ranks_changed_feature_first_and_sums_to_score_difference(spark):
    flows_df = make_flows_df(
        spark, {"ack_count": 0}, {"flow_duration": None}, *[{"label": "Benign"}] * 2
    )
    counts = count_flows_by_pattern(flows_df)
    detector = AttackDetector.from_counts(counts)
    scores = dict(
        collect_rows(detector.score(flows_df).select("row_idx", "attack_score"))
    )
    reasons_df = explain_detections(
        flows_df, detector, typical_benign_pattern(counts), reasons=len(FEATURES)
    ).cache()
    top_reasons_df = reasons_df.where("reason_rank = 1").select(
        "row_idx", "measure", "flow_value"
    )
    assert_same_rows(
        top_reasons_df, [(0, "ack_count", 0.0), (1, "flow_duration", None)]
    )
    assert_same_rows(
        reasons_df.groupBy("row_idx").sum("contribution"),
        [(i, scores[i] - scores[2]) for i in (0, 1)],
    )
    reasons_df.unpersist()


@pytest.mark.usefixtures("as_if_large")
def test_each_flagged_flow_has_three_reasons_on_edge_cases(spark, odd_dir):
    reasons = (
        queries.detection_explanations(spark, odd_dir)
        .toPandas()
        .sort_values("reason_rank")
    )
    assert len(reasons) and (reasons.attack_score >= 0.5).all()
    for _, flow_reasons in reasons.groupby("row_idx"):
        assert (
            list(flow_reasons.reason_rank) == [1, 2, 3]
            and flow_reasons.contribution.is_monotonic_decreasing
        )


def test_anomaly_scores_rank_attacks_above_benign_flows(spark, sample_dir):
    scores = queries.benign_anomaly_scores(spark, sample_dir).toPandas()
    assert 0.02 < scores[scores.label == "Benign"].is_anomaly.mean() < 0.09
    assert area_under_curve(scores, "anomaly_score") > 0.7


def test_profile_uses_only_benign_flows_and_gives_finite_scores_on_edge_cases(
    spark, odd_dir
):
    flows_df = read_flows(spark, odd_dir)
    profile = BenignProfile.learn(flows_df)
    assert profile == BenignProfile.learn(flows_df.where("label = 'Benign'"))
    assert np.isfinite(profile.score(flows_df).toPandas().anomaly_score).all()


def test_clusters_are_compact_and_distances_match_centroids(spark, sample_dir):
    flows_pdf = (
        queries.attack_clusters(spark, sample_dir)
        .join(read_flows(spark, sample_dir), "row_idx")
        .toPandas()
    )
    points = get_log_size_features(flows_pdf)
    centroids = np.array(
        [
            points[flows_pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        flows_pdf.distance, distances[np.arange(len(points)), flows_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == flows_pdf.cluster_id).mean() > 0.97
    assert (
        np.square(flows_pdf.distance).sum()
        < 0.3 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize(
    ("durations", "clusters"),
    [([None, -1, 0, 5], 2), ([900] * 50 + [901, 902, 903, 904], 5)],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, durations, clusters
):
    flows_df = make_flows_df(
        spark, *({"flow_duration": duration} for duration in durations)
    )
    model = FlowClusters.fit(flows_df, clusters=5)
    assert len(model.sizes) == clusters
    sizes_df = model.describe(spark).select("cluster_id", "cluster_size")
    assert_same_rows(model.assign(flows_df).groupBy("cluster_id").count(), sizes_df)


@pytest.mark.usefixtures("as_if_large")
def test_approximate_nearest_neighbours_are_within_tolerance(spark):
    rng = Random(0)

    def random_size():
        return (
            rng.choice([None, -1])
            if rng.random() < 0.05
            else int(2 ** rng.uniform(0, 12))
        )

    labels = [*LABELS * 200, *[None, "DDoS"] * 50]
    overrides = [
        {"label": label} | {feature: random_size() for feature in SIZE_MEASURES}
        for label in labels
    ]
    flows_df = make_flows_df(
        spark,
        *overrides,
        overrides[0] | {"label": ""},
        {"label": None, "fwd_bytes": 2**63 - 1},
    )
    flows_pdf = flows_df.toPandas().sort_values("row_idx")
    points = get_log_size_features(flows_pdf)
    is_candidate = flows_pdf.label.isin(LABELS).to_numpy()

    matches = collect_rows(nearest_labelled_flow(flows_df))
    assert sorted(row[0] for row in matches) == list(np.flatnonzero(~is_candidate))
    for row_idx, neighbour_idx, label, distance in matches:
        distances = np.linalg.norm(points - points[row_idx], axis=1)
        assert label == labels[neighbour_idx] and label in LABELS
        assert distance == pytest.approx(distances[neighbour_idx])
        assert (
            distance
            <= RELATIVE_TOLERANCE * distances[is_candidate].min() + ABSOLUTE_TOLERANCE
        )


@pytest.mark.usefixtures("as_if_large")
def test_suspected_mislabels_disagree_with_pattern_majority(spark, odd_dir):
    flows_df = read_flows(spark, odd_dir)
    binned = collect_rows(
        flows_df.where(F.col("label").isin(LABELS)).select(
            "row_idx", "label", *pattern_columns()
        )
    )
    counts = Counter(row[1:] for row in binned)
    opposite = dict(zip(LABELS, reversed(LABELS), strict=True))
    candidates = [
        (
            row_idx,
            label,
            opposite[label],
            counts[label, *pattern],
            counts[opposite[label], *pattern],
        )
        for row_idx, label, *pattern in binned
    ]
    expected = [
        candidate for candidate in candidates if candidate[4] >= 3 * candidate[3]
    ]
    assert expected
    assert_same_rows(find_suspected_mislabels(flows_df, min_odds=3), expected)


@pytest.mark.usefixtures("as_if_large")
def test_distributed_pca_matches_numpy(spark, odd_dir):
    df = (
        read_table(spark, odd_dir, "probe_flows")
        .withColumn("constant", F.lit(1.0))
        .repartition(3)
    )
    features = df.select(
        [name for name, dtype in df.dtypes if dtype == "double"]
    ).toPandas()
    finite_features = features.where(np.isfinite(features))
    non_constant = finite_features.loc[:, finite_features.nunique() > 1]
    eigenvalues = np.linalg.eigvalsh(non_constant.fillna(non_constant.mean()).corr())[
        ::-1
    ][:10]

    pca = PrincipalComponents.fit(df)
    explained_variance = pca.explained_variation(spark).toPandas()
    assert np.allclose(explained_variance.eigenvalue, eigenvalues)
    assert np.allclose(
        explained_variance.cumulative_share,
        eigenvalues.cumsum() / non_constant.shape[1],
    )
    scores = pca.scores(df, "record_no").drop("record_no").toPandas()
    assert np.allclose(scores.cov(ddof=0), np.diag(eigenvalues))
    assert pca.column_weights(spark).count() == 10 * non_constant.shape[1]


def test_forecast_beats_mean_baseline_on_held_out_days(spark, sample_dir):
    forecast = queries.benign_load_forecast(spark, sample_dir).toPandas()
    training_filter = (
        "label = 'Benign' AND started_at >= '2025-03-03' AND started_at < '2025-03-15'"
    )
    mean = read_flows(spark, sample_dir).where(training_filter).count() / 288
    assert len(forecast) == 48
    assert (forecast.actual_flows - forecast.forecast_flows).abs().median() < 0.5 * (
        forecast.actual_flows - mean
    ).abs().median()


def test_forecast_ignores_single_spike_and_held_out_days(spark):
    daily_counts = {1: 4, 2: 4, 3: 400, 4: 4, 5: 4, 6: 9}
    start_times = [
        datetime(2025, 3, day, 12, 30)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    flows_df = make_flows_df(
        spark, *({"label": "Benign", "started_at": ts} for ts in [*start_times, None])
    )
    forecast_df = benign_load_forecast(
        flows_df, date(2025, 3, 1), date(2025, 3, 6), forecast_days=1
    )
    peak_hours = {11: (0, 1.0), 12: (9, 2.0), 13: (0, 1.0)}
    assert_same_rows(
        forecast_df,
        [
            (datetime(2025, 3, 6, hour), *peak_hours.get(hour, (0, 0.0)))
            for hour in range(24)
        ],
    )


def test_cluster_centroids_and_pca_tables_are_written(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "new_folder", lambda *_: str(tmp_path))
    sizes_df = queries.attack_clusters(spark, odd_dir).groupBy("cluster_id").count()
    assert_same_rows(
        read_layer(spark, f"{tmp_path}/centres").select("cluster_id", "cluster_size"),
        sizes_df,
    )
    num_components = queries.feature_components(spark, odd_dir).count()
    scores_df, weights_df = (
        read_layer(spark, f"{tmp_path}/{name}") for name in ("scores", "weights")
    )
    assert_same_rows(
        scores_df.select("record_no"),
        read_table(spark, odd_dir, "probe_flows").select("record_no"),
    )
    assert (
        len(scores_df.columns) == 1 + num_components
        and weights_df.count() >= num_components**2
    )
