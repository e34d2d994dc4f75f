from itertools import permutations

import pytest

from flowsieve.operators.reports import REPORT_NAMES, FlowTally
from flowsieve.schema import TABLE_ROLES
from flowsieve.sources.tables import read_flows
from tests.support import assert_same_rows, make_flows_df, get_query_plan, collect_rows


def test_top_source_ips_breaks_ties_regardless_of_partitioning(spark):
    source_ips = [f"10.0.0.{i}" for i in range(25)]
    flows_df = make_flows_df(
        spark, {"src_ip": None}, *({"src_ip": ip} for ip in source_ips)
    )
    for num_partitions in (1, 7):
        report_df = FlowTally.of(flows_df.repartition(num_partitions)).top_source_ips()
        assert collect_rows(report_df) == [(ip, 1) for ip in sorted(source_ips)[:20]]


def test_attack_label_requires_exact_match(spark):
    flows_df = make_flows_df(
        spark, *({"label": label} for label in ("ddos", "DDoS", "ddos ", None))
    )
    assert collect_rows(FlowTally.of(flows_df).attack_rate_by_port()) == [
        (80, 4, 1, 0.25)
    ]


def test_ports_rank_by_rounded_rate_without_minimum_flow_count(spark):
    def make_rows(port, attack_count, flow_count):
        return [
            {"dst_port": port, "label": "ddos" if n < attack_count else "Benign"}
            for n in range(flow_count)
        ]

    flows_df = make_flows_df(
        spark,
        *make_rows(1, 999, 1000),
        *make_rows(2, 1, 1),
        *make_rows(3, 57, 800),
        *make_rows(None, 0, 2),
        *make_rows(5, 0, 2),
    )
    expected = [
        (2, 1, 1, 1.0),
        (1, 1000, 999, 0.999),
        (3, 800, 57, 0.0713),
        (5, 2, 0, 0.0),
        (None, 2, 0, 0.0),
    ]
    assert collect_rows(FlowTally.of(flows_df).attack_rate_by_port()) == expected


def test_labels_are_sorted_and_all_null_values_sum_to_null(spark):
    max_int_flow = {"fwd_pkts": 2**31 - 1, "bwd_pkts": None}
    flows_df = make_flows_df(
        spark,
        max_int_flow,
        max_int_flow,
        {"label": None},
        {"label": "Benign", "fwd_pkts": -1},
    )
    expected = [(None, 1, 2, 1), ("Benign", 1, -1, 1), ("ddos", 2, 2**32 - 2, None)]
    assert collect_rows(FlowTally.of(flows_df).traffic_by_label()) == expected


def test_mean_durations_round_half_away_from_zero_and_do_not_overflow(spark):
    durations = {"negative": [-1] + [0] * 7, "long": [2**62] * 4, "pending": [None]}
    flows_df = make_flows_df(
        spark,
        *(
            {"label": label, "flow_duration": d}
            for label in durations
            for d in durations[label]
        ),
    )
    expected = [
        ("negative", -0.13, -1, 0),
        ("long", 2.0**62, 2**62, 2**62),
        ("pending", None, None, None),
    ]
    assert_same_rows(FlowTally.of(flows_df).flow_duration_stats(), expected)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_partial_aggregation_does_not_change_reports(spark, odd_dir, name):
    tally = FlowTally.of(read_flows(spark, odd_dir), TABLE_ROLES, "protocol")
    assert_same_rows(tally.combined("protocol").report(name), tally.report(name))


def test_top_source_ips_prunes_columns_and_avoids_full_sort(spark, odd_dir):
    plan = get_query_plan(FlowTally.of(read_flows(spark, odd_dir)).top_source_ips())
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<src_ip:string,label:string>" in plan
    assert "EqualNullSafe(label,ddos)" in plan


def test_missing_or_non_numeric_columns_fail_fast_with_column_name(spark):
    flows_df = make_flows_df(spark)
    with pytest.raises(ValueError, match="lack required columns: dst_port"):
        FlowTally.of(flows_df.drop("dst_port"))
    with pytest.raises(ValueError, match="must be numeric: fwd_pkts"):
        FlowTally.of(flows_df.withColumn("fwd_pkts", flows_df.label))


def test_mean_durations_are_exact_regardless_of_row_order(spark):
    orderings = enumerate(permutations([2**62, 1, -(2**62)]))
    flows_df = make_flows_df(
        spark,
        *(
            {"label": str(n), "flow_duration": value}
            for n, ordering in orderings
            for value in ordering
        ),
    )
    assert (
        collect_rows(
            FlowTally.of(flows_df)
            .combined()
            .flow_duration_stats()
            .select("mean_duration")
        )
        == [(0.33,)] * 6
    )
