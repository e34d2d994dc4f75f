"""Classifier training utilities: label deduplication, bounded sampling of labelled texts, and gradient descent."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.corpus import row_key, text_or_empty
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import write_scratch_table

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size in bytes of a training sample."""

    documents: int = 10_000
    text_bytes: int = 24 << 20


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Labels other than 0 or 1 are ignored, and conflicts resolve to 1."""
    label = F.col("label").cast("int")
    return (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their labels, sampled by ``doc_id`` hash so the result is independent of partitioning.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 or 1 are ignored, and conflicts resolve to 1.
    The ids are sampled first, so the corpus texts are scanned once and only the sampled texts are shuffled.
    """
    unique_labels = deduplicate_labels(labels)
    id_hash = F.xxhash64("doc_id")
    ids = (
        unique_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(limit.documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    texts = texts.select(
        id_hash.alias("lot"),
        row_key().alias("key"),
        text_or_empty().alias("text"),
        "label",
    ).distinct()
    candidates = write_scratch_table(
        texts.withColumn("size", F.octet_length("text")), "sample"
    )

    sizes = candidates.select("lot", "key", "size")
    size_table = sizes.orderBy("lot", "key").limit(limit.documents).toArrow()
    remaining_bytes = limit.text_bytes
    fits = []
    for size in size_table["size"].to_pylist():
        fits.append(size <= remaining_bytes)
        remaining_bytes -= size * fits[-1]
    if not any(fits):
        return pa.array([], pa.string()), np.zeros(0, dtype=np.int32)
    selected_keys = docs.sparkSession.createDataFrame(
        size_table.filter(pa.array(fits)), sizes.schema
    )
    sample = candidates.join(F.broadcast(selected_keys), "key", "left_semi").toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("text", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimizer that updates the given weight arrays in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, (first_moment, second_moment), gradient in zip(
            self._weights, self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
