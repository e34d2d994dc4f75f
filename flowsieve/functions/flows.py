"""Shared column expressions for analysing the flow table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.times import SECOND, date_of
from flowsieve.schema import ATTACK_LABEL, BENIGN_LABEL

# IP protocol numbers.
TCP = 6
UDP = 17

# UDP services abused in reflection attacks, keyed by port.
REFLECTOR_SERVICES = {53: "dns", 123: "ntp", 1900: "ssdp", 11211: "memcached"}

SLOW_FLOW_DURATION = 10 * SECOND

SIZE_MEASURES = ("flow_duration", "fwd_pkts", "bwd_pkts", "fwd_bytes", "bwd_bytes")
SIZE_FEATURES = tuple(f"log_{measure}" for measure in SIZE_MEASURES)


def is_attack() -> Column:
    return F.col("label") == ATTACK_LABEL


def is_benign() -> Column:
    return F.col("label") == BENIGN_LABEL


def is_labelled() -> Column:
    return F.col("label").isin(ATTACK_LABEL, BENIGN_LABEL)


def flow_date() -> Column:
    """Return the flow's start date, aliased as ``flow_date``."""
    return date_of("started_at").alias("flow_date")


def is_half_open() -> Column:
    """Check for a TCP handshake that the source initiated but never completed."""
    return (
        (F.col("protocol") == TCP)
        & (F.col("syn_count") > 0)
        & (F.col("ack_count") == 0)
    )


def is_reflected() -> Column:
    return (F.col("protocol") == UDP) & F.col("src_port").isin(*REFLECTOR_SERVICES)


def is_unanswered() -> Column:
    return F.col("bwd_pkts") == 0


def attack_vector() -> Column:
    """Classify an attack flow by technique, aliased as ``attack_vector``."""
    is_tcp = F.col("protocol") == TCP
    return (
        F.when(is_half_open(), "syn_flood")
        .when(is_tcp & (F.col("flow_duration") >= SLOW_FLOW_DURATION), "slow_tcp")
        .when(is_tcp, "tcp_flood")
        .when(is_reflected(), "reflection")
        .when(F.col("protocol") == UDP, "udp_flood")
        .otherwise("other")
        .alias("attack_vector")
    )


def log_size_features() -> dict[str, Column]:
    """Return log-scaled duration, packet and byte features, keyed by name. Null and negative values count as 0."""
    log_sizes = (F.ln(F.greatest(measure, F.lit(0)) + 1.0) for measure in SIZE_MEASURES)
    return dict(zip(SIZE_FEATURES, log_sizes, strict=True))
