"""Tests for traffic rules using hand-computed results, mostly boundary cases, and for sketch error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite
from flowsieve.schema import MEASURES
from flowsieve.sources.tables import read_flows
from flowsieve.traffic import (
    blocking,
    hosts,
    incidents,
    load,
    networks,
    queries,
    sketches,
)
from flowsieve.traffic.signatures import attack_signatures
from flowsieve.traffic.sql import EXACT_ROLLING_SOURCES
from tests.support import (
    NOON,
    assert_same_rows,
    seconds_after_noon,
    make_flows_df,
    get_query_plan,
    collect_rows,
    run_sql,
    make_df,
)

MICROS_PER_SECOND = 1_000_000


def test_gap_equal_to_threshold_does_not_split_episode(spark):
    flows_df = make_flows_df(
        spark,
        *(
            {"started_at": seconds_after_noon(seconds)}
            for seconds in (0, 300, 600.000001)
        ),
    )
    expected = [
        ("10.9.0.1", seconds_after_noon(0), seconds_after_noon(300), 2, 1, 4),
        (
            "10.9.0.1",
            seconds_after_noon(600.000001),
            seconds_after_noon(600.000001),
            1,
            1,
            2,
        ),
    ]
    assert_same_rows(incidents.attack_episodes(flows_df), expected)


def test_under_attack_window_is_one_minute_inclusive(spark):
    benign_rows = (
        {"label": "Benign", "started_at": seconds_after_noon(seconds)}
        for seconds in (29.999999, 30, 90, 90.000001)
    )
    flows_df = make_flows_df(
        spark,
        {"started_at": seconds_after_noon(30)},
        *benign_rows,
        {"label": "Benign", "dst_ip": "never attacked"},
    )
    benign_counts_df = incidents.benign_flows_under_attack(flows_df).select(
        "dst_ip", "under_attack", "benign_flows"
    )
    assert_same_rows(benign_counts_df, [("10.9.0.1", True, 2), ("10.9.0.1", False, 2)])


def test_episode_is_detected_at_end_of_first_surge_window(spark):
    flows_df = make_flows_df(
        spark,
        {"started_at": seconds_after_noon(250)},
        *[{"started_at": seconds_after_noon(310)}] * 10,
        {"started_at": seconds_after_noon(9000)},
    )
    expected = [
        (
            "10.9.0.1",
            seconds_after_noon(250),
            11,
            seconds_after_noon(600),
            350.0,
            10,
            10,
        ),
        ("10.9.0.1", seconds_after_noon(9000), 1, *[None] * 4),
    ]
    assert_same_rows(incidents.detection_delay(flows_df), expected)


def test_benign_surge_does_not_count_as_attack_detection(spark):
    flows_df = make_flows_df(spark, {}, *[{"label": "Benign"}] * 30)
    assert_same_rows(
        incidents.detection_delay(flows_df),
        [("10.9.0.1", seconds_after_noon(0), 1, *[None] * 4)],
    )


def test_flow_exported_twice_does_not_count_as_returning_host(spark):
    corrected_rows = [
        {"src_ip": "corrected", "flow_id": "same", "started_at": start}
        for start in (seconds_after_noon(0), None)
    ]
    returning_rows = [
        {"src_ip": "returning", "started_at": seconds_after_noon(seconds)}
        for seconds in (0, 1)
    ]
    estimate_df = hosts.spoofing_estimate(
        make_flows_df(spark, {}, {}, *corrected_rows, *returning_rows, {"src_ip": None})
    )
    assert_same_rows(estimate_df.select("attack_flows", "one_off_flows"), [(7, 4)])


def test_back_to_back_flows_are_not_concurrent(spark):
    intervals = [(0, 10, "ddos"), (10, 10, "ddos"), (15, 1, "Benign"), (18, 1, "ddos")]
    row_overrides = (
        {
            "started_at": seconds_after_noon(start),
            "flow_duration": duration * MICROS_PER_SECOND,
            "label": label,
        }
        for start, duration, label in intervals
    )
    flows_df = make_flows_df(spark, *row_overrides)
    assert_same_rows(
        load.peak_concurrent_flows(flows_df),
        [("10.9.0.1", 4, 2, seconds_after_noon(15), 1)],
    )


def test_flow_bytes_are_prorated_across_minutes(spark):
    long_flow = {
        "started_at": seconds_after_noon(30),
        "flow_duration": 150 * MICROS_PER_SECOND,
        "fwd_bytes": 1500,
        "bwd_bytes": -1,
    }
    flows_df = make_flows_df(
        spark,
        long_flow,
        {"started_at": seconds_after_noon(60), "flow_duration": 0, "label": None},
    )
    expected = [
        (seconds_after_noon(0), 1, 300.0, 300.0),
        (seconds_after_noon(60), 2, 900.0, 600.0),
        (seconds_after_noon(120), 1, 600.0, 600.0),
    ]
    assert_same_rows(load.bandwidth_timeline(flows_df), expected)


def test_network_lookup_uses_longest_prefix_match(spark):
    cidr_blocks = [
        (1, "0.0.0.0/0", "all"),
        (3, "10.0.0.0/8", "new"),
        (2, "10.0.0.0/8", "old"),
        (4, "10.1.0.0/16", None),
    ]
    registry_df = make_df(
        spark, "block_id BIGINT, cidr_block STRING, network_name STRING", cidr_blocks
    )
    expected = [
        ("255.0.0.1", "all"),
        ("10.0.255.255", "new"),
        ("10.1.0.0", None),
        ("fd00::1", None),
        (None, None),
    ]
    sources_df = make_df(spark, "src_ip STRING, owner STRING", expected).drop("owner")
    assert_same_rows(networks.with_network_name(sources_df, registry_df), expected)


def test_heavy_prefix_threshold_excludes_flows_of_longer_heavy_prefixes(spark):
    source_ips = ["10.0.0.1"] * 4 + [
        "10.0.0.2",
        "10.0.0.3",
        "10.0.1.1",
        "10.7.0.1",
        "11.0.0.1",
        "12.0.0.1",
    ]
    prefixes_df = networks.heavy_attack_prefixes(
        make_flows_df(spark, *({"src_ip": ip} for ip in source_ips)), min_percent=30
    )
    assert_same_rows(
        prefixes_df,
        [("10.0.0.1/32", 32, 4, 4), ("10.0.0.0/16", 16, 7, 3), ("0.0.0.0/0", 0, 10, 3)],
    )


def test_blocklist_backtest_uses_only_prior_days(spark):
    attacks = [
        ("a", 0),
        ("a", 0),
        ("b", 1),
        ("b", 1),
        ("b", 1),
        ("a", 1),
        ("b", 5),
        ("b", 5),
        ("a", 5),
    ]
    flows_df = make_flows_df(
        spark,
        *(
            {"src_ip": ip, "started_at": NOON + timedelta(days=day)}
            for ip, day in attacks
        ),
    )
    backtest_df = blocking.blocklist_backtest(flows_df, list_size=1)
    assert "WindowGroupLimit" in get_query_plan(backtest_df)
    blocked_df = backtest_df.orderBy("flow_date").select(
        "listed_sources", "blocked_attack_flows"
    )
    assert collect_rows(blocked_df) == [(0, 0), (1, 1), (1, 1)]


def test_rate_limit_prorates_excess_between_attack_and_benign_flows(spark):
    flows_df = make_flows_df(
        spark, {}, {}, {}, {"label": "Benign"}, {"started_at": seconds_after_noon(60)}
    )
    assert_same_rows(
        blocking.rate_limit_backtest(flows_df, [2, 4]),
        [(2, 4, 1.5, 1, 0.5), (4, 4, 0.0, 1, 0.0)],
    )


def test_signature_excludes_benign_flows_on_same_port(spark):
    flood_rows = [{"ack_count": 0, "fwd_bytes": size} for size in (100, 100, 900)]
    flows_df = make_flows_df(spark, *flood_rows, {}, {"label": "Benign"})
    assert_same_rows(
        attack_signatures(flows_df),
        [("10.9.0.1", 6, 80, None, True, None, 3, 0, 0.75, 0.0)],
    )


def test_larger_flood_does_not_allow_more_false_positives(spark):
    flows_df = make_flows_df(
        spark, *[{"ack_count": 0}] * 1_000, {}, *[{"label": "Benign"}] * 20
    )
    signature_df = attack_signatures(flows_df).select(
        "half_open", "matched_attack_flows", "matched_benign_flows", "benign_share"
    )
    assert_same_rows(signature_df, [(True, 1_000, 0, 0.0)])


def test_approx_rolling_source_counts_are_within_tolerance(spark, odd_dir):
    exact = {
        row[:3]: row[3:]
        for row in collect_rows(run_sql(EXACT_ROLLING_SOURCES, odd_dir))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_rolling_sources(spark, odd_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip(estimated[key], counts, strict=True)
        )


def test_source_sketch_size_is_bounded_at_high_cardinality(spark):
    flows_df = make_flows_df(spark, {}).withColumn(
        "src_ip", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    daily_sketches_df = sketches.daily_source_sketches(flows_df)
    assert len(daily_sketches_df.first().sketch) < 17_000
    assert (
        abs(sketches.rolling_sources(daily_sketches_df).first().week_sources - 200_000)
        < 10_000
    )


def assert_quantiles_within_tolerance(values_by_group, quantiles):
    for label, measure, percentile, count, estimate in quantiles:
        sorted_values = values_by_group[label, measure]
        target_rank = len(sorted_values) * percentile / 100
        tolerance = len(sorted_values) / 1000 + 1
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert count == len(sorted_values) and lower_rank < upper_rank
        assert (
            lower_rank <= target_rank + tolerance
            and upper_rank >= target_rank - tolerance
        )


def test_quantiles_of_edge_case_data_are_within_rank_tolerance(spark, odd_dir):
    flows_df = read_flows(spark, odd_dir).where("label IN ('ddos', 'Benign')")
    unpivoted_df = flows_df.unpivot("label", list(MEASURES), "name", "value").where(
        is_finite("value")
    )
    grouped_df = unpivoted_df.groupBy("label", "name").agg(
        F.sort_array(F.collect_list("value"))
    )
    values_by_group = {
        (label, measure): sorted_values
        for label, measure, sorted_values in grouped_df.collect()
    }
    quantiles = collect_rows(queries.approx_measure_quantiles(spark, odd_dir))
    assert len(quantiles) == 4 * len(values_by_group)
    assert_quantiles_within_tolerance(values_by_group, quantiles)


def test_quantile_error_bound_holds_when_input_exceeds_sketch_capacity(spark):
    flows_df = spark.range(500_000).withColumn("label", F.lit("ddos"))
    assert_quantiles_within_tolerance(
        {("ddos", "id"): range(500_000)},
        collect_rows(sketches.measure_quantiles(flows_df, columns=["id"])),
    )


def test_finds_heavy_hitters_among_many_spoofed_sources(spark):
    row_id = F.col("id")
    repeated_source = (
        F.when(row_id < 30_000, "flood")
        .when(row_id < 30_100, "just")
        .when(row_id < 30_199, "nearly")
    )
    spoofed_source = row_id.cast("string")
    flows_df = spark.range(100_000).withColumns(
        {"src_ip": repeated_source.otherwise(spoofed_source), "label": F.lit("ddos")}
    )
    assert_same_rows(
        sketches.heavy_sources(flows_df),
        [("flood", 30_000, 100_000), ("just", 100, 100_000)],
    )
