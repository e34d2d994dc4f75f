"""Predefined traffic queries over a directory of tables (see :mod:`flowsieve.sources.tables`)."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.cleaning import build_silver
from flowsieve.sources.layers import read_layer, write_layer
from flowsieve.sources.scratch import new_folder
from flowsieve.sources.tables import read_flows, read_table
from flowsieve.traffic import (
    blocking,
    hosts,
    incidents,
    load,
    networks,
    rankings,
    signatures,
    sketches,
)


def daily_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 attack sources per day in the silver layer, with their previous day's rank."""
    return rankings.daily_top_sources(build_silver(read_flows(spark, data_dir)))


def port_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attacked ports in the silver layer by attack rate, adjusted for sample size."""
    return rankings.port_risk_ranking(build_silver(read_flows(spark, data_dir)))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of flow duration per label in the silver layer."""
    return rankings.duration_percentiles(build_silver(read_flows(spark, data_dir)))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and distinct sources by day, protocol and label, with all subtotals."""
    return rankings.traffic_cube(read_flows(spark, data_dir))


def attack_vector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily attack traffic by attack vector."""
    return rankings.attack_vector_mix(read_flows(spark, data_dir))


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a behaviour profile for each source address."""
    return hosts.source_profiles(read_flows(spark, data_dir))


def target_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each attacked host."""
    return hosts.target_profiles(read_flows(spark, data_dir))


def source_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source and port entropy per host and hour."""
    return hosts.source_entropy(read_flows(spark, data_dir))


def scanning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that probe at least ten endpoints within an hour."""
    return hosts.scanning_sources(read_flows(spark, data_dir))


def spoofing_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spoofing as the share of each host's attack traffic from addresses seen only once."""
    return hosts.spoofing_estimate(read_flows(spark, data_dir))


def reflector_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open reflectors used in attacks, by network owner and service."""
    return networks.reflector_inventory(
        read_flows(spark, data_dir), read_table(spark, data_dir, "address_blocks")
    )


def attack_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source network owner, for abuse reporting."""
    return networks.attack_by_network(
        read_flows(spark, data_dir), read_table(spark, data_dir, "address_blocks")
    )


def heavy_attack_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific prefixes that each send at least 1% of the attack flows."""
    return networks.heavy_attack_prefixes(read_flows(spark, data_dir))


def attacker_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention for attack sources."""
    return blocking.attacker_retention(read_flows(spark, data_dir))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily attack and benign flows that a blocklist of the top 20 prior attackers would have blocked."""
    return blocking.blocklist_backtest(read_flows(spark, data_dir))


def allowlist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily flows that an allowlist of sources with a benign-only history would have admitted."""
    return blocking.allowlist_backtest(read_flows(spark, data_dir))


def rate_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flows that per-source, per-minute rate limits would have dropped."""
    return blocking.rate_limit_backtest(read_flows(spark, data_dir))


def attack_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the packet filter rule per host that matches the most attack flows within the false positive limits."""
    return signatures.attack_signatures(read_flows(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each target's attack flows into episodes, splitting on gaps of more than five minutes."""
    return incidents.attack_episodes(read_flows(spark, data_dir))


def peak_concurrent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent flow count per host."""
    return load.peak_concurrent_flows(read_flows(spark, data_dir))


def bandwidth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and attack bytes per minute."""
    return load.bandwidth_timeline(read_flows(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each host's five-minute flow count, using the previous hour as the baseline."""
    return incidents.volume_spikes(read_flows(spark, data_dir))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from the start of each attack episode to its detection as a volume spike."""
    return incidents.detection_delay(read_flows(spark, data_dir))


def benign_flows_under_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often benign flows go unanswered within a minute after an attack flow and at other times."""
    return incidents.benign_flows_under_attack(read_flows(spark, data_dir))


def approx_rolling_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per host and day, and estimate daily and weekly distinct sources from the stored sketches."""
    path = f"{new_folder(spark, 'sketches')}/daily_sources"
    write_layer(
        sketches.daily_source_sketches(read_flows(spark, data_dir)), path, "parquet"
    )
    return sketches.rolling_sources(read_layer(spark, path))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of every measure, separately for attack and benign flows."""
    return sketches.measure_quantiles(read_flows(spark, data_dir))


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that each send at least 0.1% of the attack flows, using bounded memory."""
    return sketches.heavy_sources(read_flows(spark, data_dir))
