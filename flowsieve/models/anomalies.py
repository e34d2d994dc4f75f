"""Anomaly detection trained on benign traffic only.

The model is a set of 2D histograms over coarse logarithmic bins of related features. A flow's score is its total
negative log-likelihood under them, in bits. Training is a single counting pass, and the bins bound the model size.
"""

import json
import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import TCP, UDP, is_benign
from flowsieve.functions.numbers import clamp
from flowsieve.models.features import BINS, FIRST_CLIENT_PORT, Feature

# Smoothing pseudocount, so that empty cells get a high but finite score.
_PRIOR_COUNT = 0.5


@dataclass(frozen=True)
class BenignProfile:
    """A histogram model of benign traffic. Flows that score above ``cut_off`` are anomalies.

    ``surprise[h][cell]`` is the negative log-probability, in bits, of a cell in histogram ``h``.
    """

    surprise: list[list[float]]
    cut_off: float

    @classmethod
    def learn(cls, flows: DataFrame, anomaly_rate: float = 0.05) -> "BenignProfile":
        """Fit on benign flows only, choosing a threshold that about ``anomaly_rate`` of them exceed."""
        benign, cells = flows.where(is_benign()), _cells()
        counts = np.full((len(cells), BINS**2), _PRIOR_COUNT)
        by_cell = benign.select(
            F.posexplode(F.array(cells)).alias("histogram", "cell")
        ).groupBy("histogram", "cell")
        for histogram, cell, count in by_cell.count().collect():
            counts[histogram, cell] += count
        profile = cls(
            np.log2(counts.sum(axis=1, keepdims=True) / counts).tolist(), math.inf
        )
        (threshold,) = (
            profile.score(benign)
            .agg(F.percentile_approx("anomaly_score", 1 - anomaly_rate, 1000))
            .first()
        )
        return profile if threshold is None else replace(profile, cut_off=threshold)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``is_anomaly`` to a batch or streaming DataFrame."""
        # Pass each histogram as a single JSON literal, which Spark constant-folds before reading any rows.
        histograms = (
            F.from_json(F.lit(json.dumps(bits)), "ARRAY<DOUBLE>")
            for bits in self.surprise
        )
        scored = flows.withColumn(
            "anomaly_score", sum(map(F.get, histograms, _cells()))
        )
        return scored.withColumn("is_anomaly", F.col("anomaly_score") > self.cut_off)


def _cells() -> list[Column]:
    """Return a flow's cell index in each histogram."""
    syn = clamp("syn_count", 0, 2)
    ack = clamp("ack_count", 0, 2)
    handshake = (
        F.when(F.col("protocol") == TCP, 3 * syn + ack)
        .when(
            F.col("protocol") == UDP,
            F.when(F.col("src_port") < FIRST_CLIENT_PORT, 9).otherwise(10),
        )
        .otherwise(11)
    )
    request_size = F.expr(Feature("try_divide(fwd_bytes, fwd_pkts)", 2).bin)
    reply_size = F.expr(Feature("try_divide(bwd_bytes, bwd_pkts)", 2).bin)
    reply_ratio = F.expr(Feature("try_divide(bwd_pkts * 8d, fwd_pkts)", 2).bin)
    packets = F.expr(Feature("fwd_pkts", 1).bin)
    inter_arrival_time = F.expr(Feature("iat_mean", 0.5).bin)
    axes = (
        (handshake, packets),
        (handshake, request_size),
        (request_size, reply_size),
        (packets, reply_ratio),
        (packets, inter_arrival_time),
    )
    return [x_bin * BINS + y_bin for x_bin, y_bin in axes]
