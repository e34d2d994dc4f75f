"""Attack traffic aggregated by the network owner and prefix of its IPv4 source addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.addresses import (
    network_address,
    ipv4_number,
    format_ipv4,
    is_cidr,
)
from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import REFLECTOR_SERVICES, is_attack, is_reflected
from flowsieve.functions.numbers import total
from flowsieve.operators.skew import lookup_join
from flowsieve.sources.scratch import checkpoint

PREFIX_LENGTHS = (32, 24, 16, 8, 0)

_BLOCK_KEYS = ["prefix_length", "network"]
_BYTES_PER_BLOCK = 64


def attack_by_network(flows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count flows, attack flows and attack sources per network owner. Sources with no named owner group under null."""
    sources = flows.groupBy("src_ip").agg(
        F.count("*").alias("flows"), F.count_if(is_attack()).alias("attacks")
    )
    enriched = with_network_name(sources, blocks)
    return enriched.groupBy("network_name").agg(
        F.sum("flows").alias("total_flows"),
        F.sum("attacks").alias("attack_flows"),
        F.count_if((F.col("attacks") > 0) & all_not_null("src_ip")).alias(
            "attack_sources"
        ),
    )


def reflector_inventory(flows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count open reflectors and sum their attack traffic per network owner and abused service.

    Reflected traffic carries the server's real address, so its owner can be asked to close the service.
    """
    service = F.coalesce(
        *(
            F.when(F.col("src_port") == port, name)
            for port, name in REFLECTOR_SERVICES.items()
        )
    )
    reflectors = (
        flows.where(is_attack() & is_reflected() & all_not_null("src_ip"))
        .groupBy("src_ip", service.alias("service"))
        .agg(F.count("*").alias("flows"), total("fwd_bytes").alias("bytes"))
    )
    enriched = with_network_name(reflectors, blocks)
    return enriched.groupBy("network_name", "service").agg(
        F.count("*").alias("reflectors"),
        F.sum("flows").alias("attack_flows"),
        F.sum("bytes").alias("attack_bytes"),
    )


def with_network_name(sources: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``network_name`` by longest-prefix match on ``src_ip``, using the latest entry for each block.

    Rows in ``sources`` must be distinct. The match is an equi-join with one lookup per address and prefix length
    in use. The registry's size is estimated first, and it is broadcast only if it is small.
    """
    registry = _get_latest_blocks(blocks)
    size_estimate = F.count("*") * _BYTES_PER_BLOCK + total(
        F.octet_length("network_name")
    )
    lengths, registry_bytes = registry.agg(
        F.collect_set("prefix_length"), size_estimate
    ).first()
    lengths = sorted(lengths) or [32]
    source_prefixes = _explode_prefixes(
        sources.withColumn("address", ipv4_number(F.col("src_ip"))), lengths
    )
    joined = lookup_join(source_prefixes, registry, _BLOCK_KEYS, registry_bytes, "left")
    # Keep one lookup row per source even without a match, so that unmatched sources stay in the result.
    candidates = joined.where(
        all_not_null("block_id") | (F.col("prefix_length") == lengths[0])
    )
    return candidates.groupBy(*sources.columns).agg(
        F.max_by("network_name", "prefix_length").alias("network_name")
    )


def heavy_attack_prefixes(
    flows: DataFrame,
    min_percent: float = 1,
    prefix_lengths: Sequence[int] = PREFIX_LENGTHS,
) -> DataFrame:
    """Find hierarchical heavy hitters: the most specific prefixes with at least ``min_percent`` of attack flows each.

    The threshold applies to ``residual_flows``, which excludes flows already covered by longer reported prefixes.
    """
    source_counts = flows.where(is_attack()).groupBy("src_ip").count()
    addresses = checkpoint(
        source_counts.select(
            ipv4_number(F.col("src_ip")).alias("address"), "count"
        ).dropna()
    )
    (total_attack_flows,) = addresses.agg(total("count")).first()
    lengths = sorted(set(prefix_lengths), reverse=True)

    def is_heavy_hitter(count_column: str) -> Column:
        return (F.col(count_column) > 0) & (
            F.col(count_column) * 100 >= total_attack_flows * min_percent
        )

    # A residual can only meet the threshold if the total does, leaving at most 100 / min_percent prefixes per length.
    candidates = (
        _explode_prefixes(addresses, lengths)
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.sum("count").alias("attack_flows"), F.sum("count").alias("residual_flows")
        )
        .where(is_heavy_hitter("attack_flows"))
    )
    prefix_length = F.col("prefix_length")
    residual = F.col("residual_flows")
    for length in lengths[1:]:
        prefix_window = Window.partitionBy(
            network_address(F.col("network"), F.lit(length))
        )
        descendant_flows = F.sum(
            F.when(prefix_length > length, residual).otherwise(0)
        ).over(prefix_window)
        updated_residual = F.when(
            prefix_length == length, residual - descendant_flows
        ).otherwise(residual)
        candidates = candidates.withColumn("residual_flows", updated_residual).where(
            is_heavy_hitter("residual_flows")
        )
    cidr_block = F.concat_ws("/", format_ipv4(F.col("network")), prefix_length)
    return candidates.select(
        cidr_block.alias("cidr_block"),
        "prefix_length",
        "attack_flows",
        "residual_flows",
    )


def _explode_prefixes(addresses: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode each row into one per ``prefix_length`` and add the ``network`` containing its ``address``."""
    exploded = addresses.withColumn("prefix_length", F.explode(F.lit(lengths)))
    return exploded.withColumn(
        "network", network_address(F.col("address"), F.col("prefix_length"))
    )


def _get_latest_blocks(blocks: DataFrame) -> DataFrame:
    """Return the latest entry for each block, skipping CIDR strings that are malformed or have host bits set."""
    cidr = F.col("cidr_block")
    network = F.col("network")
    return (
        blocks.withColumn(
            "prefix_length",
            F.when(is_cidr(cidr), F.substring_index(cidr, "/", -1).cast("int")),
        )
        .withColumn("network", ipv4_number(F.substring_index(cidr, "/", 1)))
        .where(network == network_address(network, F.col("prefix_length")))
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.max("block_id").alias("block_id"),
            F.max_by("network_name", "block_id").alias("network_name"),
        )
    )
