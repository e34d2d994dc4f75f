import numpy as np
import pytest

from flowsieve.quality.distributions import feature_separation
from flowsieve.quality.drift import feature_drift
from flowsieve.quality.lateness import late_flow_audit
from flowsieve.quality.lineage import silver_lineage
from flowsieve.quality.quarantine import ingest_with_quarantine
from flowsieve.quality.redundancy import correlated_pairs
from flowsieve.quality.validation import split_valid_flows
from flowsieve.schema import BRONZE_FILE_SCHEMA
from flowsieve.sources.layers import read_layer
from tests.support import (
    CSV_HEADER,
    INF,
    NAN,
    DEFAULT_FLOW,
    assert_same_rows,
    seconds_after_noon,
    make_csv_line,
    make_flows_df,
    make_messages_df,
    make_df,
)


def test_ingest_routes_each_data_line_to_bronze_or_quarantine(spark, tmp_path):
    # The last three lines are intentionally malformed.
    lines = [
        CSV_HEADER,
        "",
        make_csv_line(label='"a,b"'),
        "1,2",
        make_csv_line() + ",",
        make_csv_line(protocol="x", fwd_pkts="y"),
    ]
    rows = [(i, "a.csv", i + 1, line) for i, line in enumerate(lines)]
    lines_df = make_df(
        spark,
        "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING",
        rows,
    )
    paths = ingest_with_quarantine(lines_df, str(tmp_path))

    bronze_df = read_layer(spark, paths["bronze"])
    assert bronze_df.schema == BRONZE_FILE_SCHEMA
    assert_same_rows(bronze_df, [(DEFAULT_FLOW | {"label": "a,b"}).values()])
    errors = [
        (2, "too_few_fields", None),
        (23, "too_many_fields", None),
        (22, "bad_value", "protocol"),
    ]
    expected = [row + error for row, error in zip(rows[3:], errors, strict=True)]
    assert_same_rows(read_layer(spark, paths["quarantine"]), expected)


def test_validation_routes_each_flow_to_valid_or_quarantine_exactly_once(
    spark, tmp_path
):
    flows_df = make_flows_df(
        spark,
        {"dst_port": 65535},
        {"flow_id": "f0", "label": None, "fwd_pkts": -1},
        {"dst_port": None},
    )
    paths = split_valid_flows(flows_df, str(tmp_path))
    assert_same_rows(read_layer(spark, paths["valid"]), flows_df.where("row_idx = 0"))
    expected = [
        (1, ["unknown_label", "negative_measure", "repeated_flow_id"]),
        (2, ["missing_key_column"]),
    ]
    assert_same_rows(
        read_layer(spark, paths["quarantine"]).select("row_idx", "broken_rules"),
        expected,
    )


def test_validation_fails_before_writing_if_key_column_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        split_valid_flows(make_flows_df(spark, {}).drop("label"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_lineage_handles_hash_collisions(spark):
    # Spark's hash functions skip nulls, so the first two rows collide despite being different.
    colliding_rows = [
        {"fwd_pkts": None, "bwd_pkts": 7},
        {"fwd_pkts": 7, "bwd_pkts": None},
    ]
    flows_df = make_flows_df(spark, *colliding_rows, {}, {"byte_rate": INF}, {})
    assert_same_rows(
        silver_lineage(flows_df),
        [(2, "f2", 2, 3, True), (3, "f3", 2, 3, False), (4, "f4", 2, 3, True)],
    )


def test_separation_counts_ties_as_half(spark):
    rates_by_label = {
        "ddos": [0.0, 2.0, NAN],
        "Benign": [-0.0, 1.0, INF],
        "other": [9.0],
    }
    flows_df = make_flows_df(
        spark,
        *(
            {"label": label, "pkt_rate": rate}
            for label in rates_by_label
            for rate in rates_by_label[label]
        ),
    )
    expected = [("pkt_rate", 2, 2, 2.5 / 4), ("bulk_rate", 0, 0, None)]
    assert_same_rows(feature_separation(flows_df, ["pkt_rate", "bulk_rate"]), expected)


def test_drift_deduplicates_messages(spark):
    flows_df = make_flows_df(
        spark, *({"fwd_pkts": packets} for packets in (1, 2, 3, 4))
    )
    feed_df = make_messages_df(
        spark,
        {"fwd_pkts": 3},
        *[{"message_id": 9, "sent_at": seconds_after_noon(0), "fwd_pkts": 5}] * 3,
    )
    assert_same_rows(
        feature_drift(flows_df, feed_df, ["fwd_pkts"]), [("fwd_pkts", 4, 2, 0.5)]
    )


def test_drift_is_exact_for_narrow_and_wide_value_ranges(spark):
    rng = np.random.default_rng(0)

    def sample_features(shift):
        return {
            "byte_rate": 1000 + rng.normal(shift, 1, 300) / 1e6,
            "pkt_rate": rng.normal(shift - 50, 1, 300),
            "iat_mean": rng.choice([-1e308, -5e-324, -0.0, 0.0, 5e-324, 1e308], 300),
        }

    def to_records(columns):
        return (
            {name: float(values[i]) for name, values in columns.items()}
            for i in range(300)
        )

    baseline = sample_features(0)
    current = sample_features(0.2)
    expected = [
        (
            name,
            300,
            300,
            max(
                abs((baseline[name] <= x).mean() - (current[name] <= x).mean())
                for x in [*baseline[name], *current[name]]
            ),
        )
        for name in baseline
    ]
    drift_df = feature_drift(
        make_flows_df(spark, *to_records(baseline)),
        make_messages_df(spark, *to_records(current)),
        list(baseline),
    )
    assert_same_rows(drift_df, expected)


def test_lateness_is_measured_only_against_previously_sent_messages(spark):
    time_offsets = [(0, 1000), (0, 0), (1, 940), (1, 939.999999)]
    feed_df = make_messages_df(
        spark,
        *(
            {
                "sent_at": seconds_after_noon(sent),
                "started_at": seconds_after_noon(started),
            }
            for sent, started in time_offsets
        ),
    )
    assert_same_rows(
        late_flow_audit(feed_df, [60, 600]), [(60, 4, 1, 1), (600, 4, 0, 0)]
    )


def test_correlation_avoids_catastrophic_cancellation(spark):
    # The extreme value in `outlier` and the only variation in `constant` are in rows where `steady` is null or NaN.
    steady = [1.0, 2.0, 3.0, 4.0]
    outlier = [1.0, 2.1, 2.9, 4.2]
    rows = [
        *((a, b, 5.0) for a, b in zip(steady, outlier, strict=True)),
        (None, 1e12, None),
        (NAN, None, 6.0),
    ]
    pairs_df = correlated_pairs(
        make_df(spark, "steady DOUBLE, outlier DOUBLE, constant DOUBLE", rows)
    )
    assert_same_rows(
        pairs_df, [("outlier", "steady", 4, float(np.corrcoef(steady, outlier)[0, 1]))]
    )


def test_correlation_uses_outlier_row_only_for_complete_pairs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    rng = np.random.default_rng(0)
    columns = list("abcdef")
    values = rng.normal(size=(200, 1)) + rng.normal(scale=0.2, size=(200, 6))
    values = np.vstack([values, [1e12] * 3 + [NAN] * 3])
    df = make_df(
        spark, ", ".join(f"{name} DOUBLE" for name in columns), values.tolist()
    ).repartition(3)
    samples_by_pair = {
        (a, b): values[: 200 + (b < 3), [a, b]]
        for a in range(6)
        for b in range(a + 1, 6)
    }
    expected = [
        (columns[a], columns[b], len(samples), float(np.corrcoef(samples.T)[0, 1]))
        for (a, b), samples in samples_by_pair.items()
    ]
    assert_same_rows(correlated_pairs(df), expected)
