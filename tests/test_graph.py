"""Compare the graph algorithms with brute-force results on worst-case graphs: long chains, hubs and pruning cascades."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import pytest

from flowsieve.graph import links as link_runs
from flowsieve.graph import queries
from flowsieve.graph.botnets import botnet_communities
from flowsieve.graph.components import connected_components
from flowsieve.graph.core import k_core
from flowsieve.graph.overlap import shared_attacker_targets
from flowsieve.graph.suspicion import suspicion_rank
from flowsieve.sources.scratch import Workspace
from flowsieve.sources.tables import read_flows
from tests.support import assert_same_rows, seconds_after_noon, make_flows_df


@pytest.fixture
def short_runs(as_if_large, monkeypatch):
    monkeypatch.setattr(link_runs, "LINKS_PER_RUN", 48)


def make_flows_from_edges(spark, edges, **overrides):
    return make_flows_df(
        spark,
        *(
            {"src_ip": source, "dst_ip": target, **overrides}
            for source, target in edges
        ),
    )


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b and None not in (a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


@pytest.mark.usefixtures("short_runs")
def test_connected_components_on_shuffled_chain_hub_and_edge_cases(spark):
    chain = Random(0).sample([f"chain {i}" for i in range(150)], 150)
    hub_edges = [(f"leaf {i}", "hub") for i in range(150)]
    edges = [
        *pairwise(chain),
        *hub_edges,
        ("hub", "leaf 0"),
        ("", "é"),
        ("self", "self"),
        (None, "hub"),
    ]
    neighbours, expected = build_adjacency(edges), []
    for members in (chain, ["hub", *dict(hub_edges)], ["", "é"]):
        edge_count = sum(len(neighbours[member]) for member in members) // 2
        expected += [
            (member, min(members), len(members), edge_count) for member in members
        ]
    assert_same_rows(
        connected_components(
            link_runs.build_edges(make_flows_from_edges(spark, edges))
        ),
        expected,
    )


@pytest.mark.usefixtures("short_runs")
def test_k_core_handles_long_pruning_cascade(spark):
    # Pruning a vertex from the chain drops the next vertex's degree below three.
    chain = [f"strip {i:03}" for i in range(80)]
    clique = [chain[-1], "a", "b", "c"]
    edges = [
        *pairwise(chain),
        *zip(chain, chain[2:], strict=False),
        *combinations(clique, 2),
    ]
    neighbours = build_adjacency(edges)
    core = set(neighbours)
    while to_prune := {
        address for address in core if len(neighbours[address] & core) < 3
    }:
        core -= to_prune
    assert core == set(clique)
    expected = [
        (address, len(neighbours[address] & core), len(neighbours[address]))
        for address in core
    ]
    assert_same_rows(
        k_core(link_runs.build_edges(make_flows_from_edges(spark, edges))), expected
    )


def test_k_core_pruning_across_partitions_does_not_rewrite_edges(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )
    stored_dfs, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda self, df, name: stored_dfs.append(df) or original_store(self, df, name),
    )
    chain = Random(0).sample([f"strip {i}" for i in range(12)], 12)
    clique = [chain[-1], "a", "b", "c"]
    edges = [
        *pairwise(chain),
        *zip(chain, chain[2:], strict=False),
        *combinations(clique, 2),
    ]
    core_df = k_core(link_runs.build_edges(make_flows_from_edges(spark, edges)))
    assert_same_rows(
        core_df.select("address", "core_degree"), [(address, 3) for address in clique]
    )
    assert len(stored_dfs) > 10 and sum("a" in df.columns for df in stored_dfs) == 3


def test_label_propagation_runs_until_convergence(spark):
    # Consecutive attacks share progressively fewer sources, so the first label reaches one more attack per iteration.
    shared_sources = [
        (step, f"{step} {i}") for step in range(23) for i in range(2 * (23 - step))
    ]
    flows_df = make_flows_from_edges(
        spark,
        [
            (source, f"target {step + offset:02}")
            for step, source in shared_sources
            for offset in (0, 1)
        ],
    )
    assert_same_rows(
        botnet_communities(flows_df).select("community_size").distinct(),
        [(len(shared_sources),)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.1, 2), (0.5, 1)])
def test_shared_attacker_targets_finds_all_pairs_with_hot_source(
    spark, min_jaccard, min_shared
):
    rng = Random(0)
    attackers = {
        f"target {i:02}": {
            "everywhere",
            *(f"source {rng.randrange(99)}" for _ in range(rng.randrange(70))),
        }
        for i in range(40)
    }
    attackers |= {
        f"twin of {target}": attackers[target] ^ {"source 0", "source 1"}
        for target in list(attackers)[:10]
    }
    expected = [
        (
            a,
            b,
            len(ips_a),
            len(ips_b),
            len(ips_a & ips_b),
            len(ips_a & ips_b) / len(ips_a | ips_b),
        )
        for (a, ips_a), (b, ips_b) in combinations(attackers.items(), 2)
        if len(ips_a & ips_b) >= min_shared
        and len(ips_a & ips_b) / len(ips_a | ips_b) >= min_jaccard
    ]
    flows_df = make_flows_from_edges(
        spark,
        [(source, target) for target in attackers for source in attackers[target]],
    )
    assert expected
    assert_same_rows(
        shared_attacker_targets(flows_df, min_jaccard, min_shared), expected
    )


def test_suspicion_rank_is_zero_without_seeds(spark):
    flows_df = make_flows_from_edges(spark, [("a", "b")], label="Benign")
    assert_same_rows(
        suspicion_rank(flows_df, steps=2), [("a", False, 0.0), ("b", False, 0.0)]
    )


def test_botnets_with_shared_host_and_targets_are_not_merged(spark):
    red = [f"red {i}" for i in range(6)]
    blue = [f"blue {i}" for i in range(6)]
    attacks = [
        (red, 0),
        ([*red, "shared", "spoofed"], 3600),
        ([*blue, "shared"], 7200),
        ([*blue, "shared"], 10800),
    ]
    flows_df = make_flows_df(
        spark,
        *(
            {
                "src_ip": source,
                "dst_ip": target,
                "started_at": seconds_after_noon(seconds),
            }
            for sources, seconds in attacks
            for source, target in product(sources, ["shop", "bank"])
        ),
    )
    expected = [
        *((source, "red 0", 7, 4, 1.0) for source in red),
        *((source, "blue 0", 7, 4, 1.0) for source in blue),
        ("spoofed", "red 0", 7, 2, 1.0),
        ("shared", "blue 0", 7, 6, 4 / 6),
    ]
    assert_same_rows(botnet_communities(flows_df), expected)


def test_each_attack_source_has_exactly_one_community_on_edge_cases(spark, odd_dir):
    members = queries.botnet_communities(spark, odd_dir).collect()
    sources = (
        read_flows(spark, odd_dir)
        .where("label = 'ddos'")
        .select("src_ip")
        .dropna()
        .distinct()
        .collect()
    )
    assert sorted(member.src_ip for member in members) == sorted(
        source for (source,) in sources
    )
    sizes = Counter(member.community_id for member in members)
    for member in members:
        assert member.community_size == sizes[member.community_id]
        assert (
            0 < member.loyalty <= 1
            if member.strikes
            else (member.community_size, member.loyalty) == (1, None)
        )
