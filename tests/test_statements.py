"""Compare every query expressible in plain SQL against DuckDB, using edge-case data and the large-input code paths."""

import pytest

from flowsieve.catalog import discover_queries
from flowsieve.graph import sql as graph
from flowsieve.operators import sql as operators
from flowsieve.plans import sql as plans
from flowsieve.quality import sql as quality
from flowsieve.sources import sql as sources
from flowsieve.streaming import sql as streaming
from flowsieve.traffic import sql as traffic
from tests.support import assert_matches_sql, get_query_plan

QUERIES = discover_queries()

STATEMENTS = {
    "csv_scan": sources.CSV_FLOWS,
    "bronze_json_scan": sources.JSON_FLOWS,
    "json_schema_inference": sources.JSON_KEY_TYPES,
    "drop_columns": operators.BRONZE,
    "infinite_to_null": operators.INFINITE_TO_NULL,
    "column_means": operators.COLUMN_MEANS,
    "impute_mean": operators.IMPUTED_FLOWS,
    "deduplicate": operators.DISTINCT_FLOWS,
    "bronze_json_sink": operators.BRONZE,
    "silver_json_sink": operators.SILVER,
    "gold_json_sink": plans.LABEL_OVERVIEW,
    "bronze_job": plans.BRONZE_FROM_CSV,
    "silver_job": plans.SILVER_FROM_JSON,
    "gold_job": plans.GOLD_FROM_FLOWS,
    "full_refresh": plans.GOLD_FROM_CSV,
    "configured_refresh": plans.GOLD_FROM_PROBE,
    "inferred_refresh": plans.GOLD_AND_INFERRED_CSV_COLUMNS,
    "foreign_layer_refresh": plans.GOLD_AND_INFERRED_JSON_COLUMNS,
    "top_source_ips": plans.TOP_SOURCE_IPS,
    "traffic_by_label": plans.TRAFFIC_BY_LABEL,
    "attack_rate_by_port": plans.ATTACK_RATE_BY_PORT,
    "flow_duration_stats": plans.FLOW_DURATION_STATS,
    "incremental_refresh": plans.SILVER_FROM_CSV,
    "feed_upsert": plans.CURRENT_FLOWS,
    "daily_traffic_backfill": plans.BACKFILLED_DAILY_TRAFFIC,
    "flow_archive": plans.ARCHIVE_TOTALS,
    "label_history": plans.LABEL_HISTORY,
    "csv_quarantine": quality.CSV_QUARANTINE,
    "flow_validation": quality.FLOW_VALIDATION,
    "silver_lineage": quality.SILVER_LINEAGE,
    "layer_reconciliation": quality.LAYER_RECONCILIATION,
    "label_conflicts": quality.LABEL_CONFLICTS,
    "imputation_impact": quality.IMPUTATION_IMPACT,
    "column_profile": quality.COLUMN_PROFILE,
    "feature_separation": quality.FEATURE_SEPARATION,
    "feature_drift": quality.FEATURE_DRIFT,
    "redundant_features": quality.REDUNDANT_FEATURES,
    "late_flow_audit": quality.LATE_FLOW_AUDIT,
    "daily_top_sources": traffic.DAILY_TOP_SOURCES,
    "port_risk_ranking": traffic.PORT_RISK_RANKING,
    "duration_percentiles": traffic.DURATION_PERCENTILES,
    "traffic_cube": traffic.TRAFFIC_CUBE,
    "attack_vector_mix": traffic.ATTACK_VECTOR_MIX,
    "source_profiles": traffic.SOURCE_PROFILES,
    "target_profiles": traffic.TARGET_PROFILES,
    "source_entropy": traffic.SOURCE_ENTROPY,
    "scanning_sources": traffic.SCANNING_SOURCES,
    "spoofing_estimate": traffic.SPOOFING_ESTIMATE,
    "attack_by_network": traffic.ATTACK_BY_NETWORK,
    "reflector_inventory": traffic.REFLECTOR_INVENTORY,
    "heavy_attack_prefixes": traffic.HEAVY_ATTACK_PREFIXES,
    "attacker_retention": traffic.ATTACKER_RETENTION,
    "blocklist_backtest": traffic.BLOCKLIST_BACKTEST,
    "allowlist_backtest": traffic.ALLOWLIST_BACKTEST,
    "rate_limit_backtest": traffic.RATE_LIMIT_BACKTEST,
    "attack_signatures": traffic.ATTACK_SIGNATURES,
    "attack_episodes": traffic.ATTACK_EPISODES,
    "volume_spikes": traffic.VOLUME_SPIKES,
    "detection_delay": traffic.DETECTION_DELAY,
    "benign_flows_under_attack": traffic.BENIGN_FLOWS_UNDER_ATTACK,
    "peak_concurrent_flows": traffic.PEAK_CONCURRENT_FLOWS,
    "bandwidth_timeline": traffic.BANDWIDTH_TIMELINE,
    "approx_heavy_sources": traffic.HEAVY_SOURCES,
    "attack_components": graph.ATTACK_COMPONENTS,
    "attack_core": graph.ATTACK_CORE,
    "shared_attacker_targets": graph.SHARED_ATTACKER_TARGETS,
    "suspicion_rank": graph.SUSPICION_RANK,
    "stream_bronze_ingest": streaming.BRONZE_BY_FILE,
    "stream_silver": streaming.FEED_SILVER,
    "stream_gold": streaming.FEED_GOLD,
    "stream_port_windows": streaming.PORT_WINDOWS,
    "stream_attack_episodes": streaming.FEED_EPISODES,
    "stream_flood_alerts": streaming.FLOOD_ALERTS,
    "stream_known_attackers": streaming.KNOWN_ATTACKER_MESSAGES,
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, written_plans, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert (
        not spark.sparkContext._jsc.getPersistentRDDs()
    ), "blocks were left on the executors"
    plan_text = "".join([*written_plans, get_query_plan(result_df)])
    assert not any(
        join in plan_text for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )
    assert_matches_sql(result_df, STATEMENTS[name], odd_dir)


@pytest.mark.parametrize(
    "name", ["bronze_job", "silver_job", "gold_job", "full_refresh"]
)
def test_refresh_matches_reference_sql_on_realistic_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)
