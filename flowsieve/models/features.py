"""Model features: coarsely binned ports, protocol and flow metrics. Addresses and timestamps are excluded.

A *pattern* is a distinct combination of bins. Traffic is highly repetitive, so there are far fewer patterns than flows
and their number grows slowly. Models can therefore train on pattern counts from one pass instead of rescanning flows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_attack, is_benign, is_labelled

BINS = 32

# Start of the ephemeral port range that operating systems assign to clients.
FIRST_CLIENT_PORT = 32768


@dataclass(frozen=True)
class Feature:
    """A flow feature that bins ``value`` on a log scale. Values at or above ``ceiling`` share the last bin.

    Features are SQL expression strings because that is how a saved model persists its preprocessing.
    """

    value: str
    bins_per_doubling: float
    ceiling: float = math.inf

    @property
    def bin(self) -> str:
        """SQL expression for the bin index. Missing and negative values map to bin 0, so no imputation is needed."""
        max_bin = min(math.log2(1 + self.ceiling) * self.bins_per_doubling, BINS - 2)
        bin_expr = f"1 + int(least(log2(1d + {self.value}) * {self.bins_per_doubling}d, {int(max_bin)}))"
        return f"coalesce(CASE WHEN {self.value} >= 0 AND {self.value} < double('Infinity') THEN {bin_expr} END, 0)"


FEATURES = {
    "protocol": Feature("protocol", 2),
    "src_port": Feature("src_port", 0.75, ceiling=FIRST_CLIENT_PORT),
    "dst_port": Feature("dst_port", 1, ceiling=1024),
    "flow_duration": Feature("flow_duration", 0.3),
    "fwd_pkts": Feature("fwd_pkts", 0.7),
    "bwd_pkts": Feature("bwd_pkts", 1),
    "syn_count": Feature("syn_count", 1.5, ceiling=3),
    "ack_count": Feature("ack_count", 1, ceiling=3),
    "fwd_bytes_per_packet": Feature("try_divide(fwd_bytes, fwd_pkts)", 1),
    "bwd_bytes_per_packet": Feature("try_divide(bwd_bytes, bwd_pkts)", 1),
}

PATTERN = {f"{name}_bin": feature.bin for name, feature in FEATURES.items()}


def pattern_columns() -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in PATTERN.items()]


def count_flows_by_pattern(flows: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``attacks`` and ``benign`` flows per pattern. Counts from separate days or exports can be unioned."""
    by_pattern = flows.where(is_labelled()).groupBy(*pattern_columns(), *extra_keys)
    return by_pattern.agg(
        F.count_if(is_attack()).alias("attacks"),
        F.count_if(is_benign()).alias("benign"),
    )
