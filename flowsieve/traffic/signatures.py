"""Packet filter rules that block attacks on a host regardless of source address."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_not_null
from flowsieve.functions.flows import (
    is_attack,
    is_benign,
    is_half_open,
    is_labelled,
    is_reflected,
)
from flowsieve.functions.numbers import integer_divide
from flowsieve.operators.skew import salted_join
from flowsieve.sources.scratch import checkpoint

PACKET_SIZE_BAND = 128

_SIGNATURE_COLUMNS = (
    "protocol",
    "dst_port",
    "src_port",
    "half_open",
    "packet_bytes_from",
)

# A rule matches on protocol and optionally on destination port, packet size and one attack vector indicator.
_RULE_GROUPING_SETS = [
    ["protocol", *port, *size, *vector]
    for port, size, vector in product(
        [[], ["dst_port"]],
        [[], ["packet_bytes_from"]],
        [[], ["src_port"], ["half_open"]],
    )
]


def attack_signatures(
    flows: DataFrame, max_benign_percent: float = 2, max_fpr_percent: float = 2
) -> DataFrame:
    """Find the rule per attacked host that matches the most attack flows within the false positive limits.

    At most ``max_benign_percent`` of a rule's matches may be benign, and it may match at most ``max_fpr_percent`` of
    the host's benign flows, regardless of attack volume. ``benign_share`` reports this false positive rate (FPR).

    A rule consists of ``protocol`` and whichever of these are not null: ``dst_port``, a reflector's ``src_port``,
    ``half_open``, and the mean forward packet size bucket starting at ``packet_bytes_from``. Ties go to the most
    specific rule. Hosts with no eligible rule are omitted.
    """
    has_packets = (F.col("fwd_pkts") > 0) & (F.col("fwd_bytes") >= 0)
    size_bucket = (
        integer_divide(integer_divide("fwd_bytes", F.col("fwd_pkts")), PACKET_SIZE_BAND)
        * PACKET_SIZE_BAND
    )
    signature_counts = checkpoint(
        flows.where(is_labelled() & all_not_null("dst_ip"))
        .withColumn("half_open", F.when(is_half_open(), True))
        .withColumn("src_port", F.when(is_reflected(), F.col("src_port")))
        .withColumn("packet_bytes_from", F.when(has_packets, size_bucket))
        .groupBy("dst_ip", *_SIGNATURE_COLUMNS)
        .agg(
            F.count_if(is_attack()).alias("attacks"),
            F.count_if(is_benign()).alias("benign"),
        )
    )
    host_totals = signature_counts.groupBy("dst_ip").agg(
        F.sum("attacks").alias("all_attacks"), F.sum("benign").alias("all_benign")
    )
    host_columns = ["dst_ip", "all_attacks", "all_benign"]
    grouping_sets = [
        [*host_columns, *rule_columns] for rule_columns in _RULE_GROUPING_SETS
    ]
    rules = (
        salted_join(signature_counts, host_totals, ["dst_ip"])
        .groupingSets(grouping_sets, *host_columns, *_SIGNATURE_COLUMNS)
        .agg(
            F.sum("attacks").alias("attacks"),
            F.sum("benign").alias("benign"),
            F.bit_count(F.grouping_id()).alias("untested"),
        )
    )
    attacks = F.col("attacks")
    benign = F.col("benign")
    wildcard_count = F.col("untested")
    has_no_null_keys = (
        sum(F.isnull(column).cast("int") for column in _SIGNATURE_COLUMNS)
        == wildcard_count
    )
    is_precise = (attacks > 0) & (
        benign * 100 <= (attacks + benign) * max_benign_percent
    )
    within_fpr_limit = benign * 100 <= F.col("all_benign") * max_fpr_percent
    sort_key = F.struct(
        (-attacks).alias("descent"),
        benign,
        wildcard_count,
        *_SIGNATURE_COLUMNS,
        attacks,
    )
    eligible_rules = rules.where(
        all_not_null("protocol") & has_no_null_keys & is_precise & within_fpr_limit
    )
    best_rules = eligible_rules.groupBy(*host_columns).agg(
        F.min(sort_key).alias("rule")
    )
    return best_rules.select(
        "dst_ip",
        *(f"rule.{column}" for column in _SIGNATURE_COLUMNS),
        F.col("rule.attacks").alias("matched_attack_flows"),
        F.col("rule.benign").alias("matched_benign_flows"),
        (F.col("rule.attacks") / F.col("all_attacks")).alias("attack_coverage"),
        (F.col("rule.benign") / F.greatest("all_benign", F.lit(1))).alias(
            "benign_share"
        ),
    )
