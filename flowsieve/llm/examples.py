"""Labelled training examples stored as a sharded table, with distributed aggregations over them.

Shards are assigned by row hash and sums use fixed-point arithmetic, so neither depends on partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import mix64, run_starts
from flowsieve.llm.corpus import batch_slices, text_or_empty, with_arrow_columns
from flowsieve.llm.learning import deduplicate_labels
from flowsieve.llm.packed_shuffle import SHUFFLE_BLOCK_SCHEMA, Route, group_by_bucket
from flowsieve.llm.words import Words, window_hashes
from flowsieve.operators.skew import lookup_join
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import Workspace, new_folder, write_scratch_table

register_pickle_by_value(__name__)

SHARD_BYTES = 8 << 20
SHARD_TEXTS = 8_192

# Per-row overhead counted towards the shard size, and the estimated broadcast size of a row of a few numbers.
_ROW_BYTES = 64
_BYTES_PER_WORD = 6
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class Batch:
    """A batch of examples within a Spark task."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def cut(cls, rows: pa.RecordBatch) -> Iterator["Batch"]:
        for row_slice in batch_slices(rows["text"]):
            yield cls(
                rows["text"][row_slice],
                rows["label"][row_slice].to_numpy(),
                rows["weight"][row_slice].to_numpy(),
            )


@dataclass(frozen=True)
class Examples:
    """A table of ``shard``, ``text``, ``size``, ``minhash``, ``label`` and ``weight``, with its totals.

    Texts with the same label and MinHash share a total weight of 1; otherwise every rare word in a heavily duplicated
    text would look predictive of its label. ``positive`` is the total weight of label 1.
    """

    rows: DataFrame
    size: int
    weight: float
    positive: float

    @classmethod
    def store(cls, docs: DataFrame, labels: DataFrame) -> "Examples":
        """Store all labelled texts untruncated, in shards sized by ``SHARD_BYTES`` and ``SHARD_TEXTS``."""
        workspace = Workspace(new_folder(docs.sparkSession, "examples"))

        def store_and_join(
            df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
        ) -> DataFrame:
            stored = workspace.store(lookup, join_keys[0])
            return lookup_join(df, stored, join_keys, stored.count() * _ROW_BYTES, how)

        texts = store_and_join(
            docs.select("doc_id", text_or_empty().alias("text")),
            deduplicate_labels(labels),
            ["doc_id"],
            "inner",
        )
        texts = with_arrow_columns(
            texts, _compute_minhashes, "minhash BIGINT", F.col("text")
        )
        texts = texts.withColumns(
            {
                "lot": F.xxhash64("doc_id", "text"),
                "size": F.octet_length("text") + _ROW_BYTES,
            }
        )
        texts = workspace.store(texts, "texts", "zstd")

        count, size = texts.agg(F.count("*"), F.sum("size")).first()
        group_cols = ["minhash", "label"]
        num_shards = 1 + max(count // SHARD_TEXTS, (size or 0) // SHARD_BYTES)
        weighted = store_and_join(
            texts,
            texts.groupBy(group_cols).count().where(F.col("count") > 1),
            group_cols,
            "left",
        ).withColumns(
            {
                "shard": F.pmod("lot", F.lit(num_shards)).cast("int"),
                "weight": 1 / F.coalesce("count", F.lit(1)),
            }
        )
        sharded = weighted.repartitionById(num_shards, "shard").sortWithinPartitions(
            "lot"
        )
        return cls.of(
            workspace.store(sharded.drop("doc_id", "lot", "count"), "shards", "zstd")
        )

    @classmethod
    def of(cls, df: DataFrame) -> "Examples":
        """Wrap stored example rows, or a filtered subset of them, and compute their totals."""
        scaled_weight = F.ceil(F.col("weight") * _FIXED_POINT_SCALE)
        totals = df.agg(
            F.sum("size"), F.sum(scaled_weight), F.sum(scaled_weight * F.col("label"))
        ).first()
        size, total_weight, positive_weight = (total or 0 for total in totals)
        return cls(
            df,
            size,
            total_weight / _FIXED_POINT_SCALE,
            positive_weight / _FIXED_POINT_SCALE,
        )

    def tally(
        self, extract_keys: Callable[[pa.Array], list[np.ndarray]], least: float
    ) -> DataFrame:
        """Return each ``key``'s weighted document frequency, overall (``in_all``) and for label 1 (``in_positive``).

        Keys with ``in_all`` below ``least`` are dropped. ``extract_keys`` returns an array of unsigned keys for each
        text; the result reinterprets their bits as signed integers.
        """
        route = Route.plan(
            self.rows.sparkSession, self.size // _BYTES_PER_WORD, _partition_hash
        )

        def emit_key_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_batches in _group_by_shard(batches):
                for batch in shard_batches:
                    if (
                        records := _aggregate_key_weights(
                            extract_keys(batch.texts), batch
                        )
                    ).size:
                        yield route.send("weights", records, shard_id)

        def reduce_key_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, payloads in group_by_bucket(batches):
                sums = np.zeros((3, 0), dtype=np.int64)
                for _, records in payloads:
                    sums = _sum_by_key(np.hstack([sums, records]))
                keys, total_weights, positive_weights = sums[
                    :, sums[1] >= least * _FIXED_POINT_SCALE
                ]
                columns = {
                    "key": keys,
                    "in_all": total_weights / _FIXED_POINT_SCALE,
                    "in_positive": positive_weights / _FIXED_POINT_SCALE,
                }
                yield pa.record_batch(columns)

        shuffled = route.deliver(
            self.rows.mapInArrow(emit_key_weights, SHUFFLE_BLOCK_SCHEMA)
        )
        return write_scratch_table(
            shuffled.mapInArrow(
                reduce_key_weights, "key BIGINT, in_all DOUBLE, in_positive DOUBLE"
            ),
            "tally",
        )

    def sum_over_shards(
        self, func: Callable[[Iterator[Batch]], np.ndarray], length: int
    ) -> np.ndarray:
        """Apply ``func`` to each shard's batches and sum the resulting vectors, which have ``length`` elements."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = np.zeros(length, dtype=np.int64)
            for _, shard_batches in _group_by_shard(batches):
                partial_sum += np.rint(func(shard_batches) * _FIXED_POINT_SCALE).astype(
                    np.int64
                )
            yield pa.record_batch(
                {
                    "place": np.flatnonzero(partial_sum),
                    "value": partial_sum[partial_sum != 0],
                }
            )

        sums = (
            self.rows.mapInArrow(sum_partition, "place BIGINT, value BIGINT")
            .groupBy("place")
            .sum("value")
            .toArrow()
        )
        total = np.zeros(length)
        total[sums[0].to_numpy()] = sums[1].to_numpy() / _FIXED_POINT_SCALE
        return total


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    """Compute each text's MinHash over four-word shingles, or over the whole text if it is shorter.

    Trailing partial shingles are dropped, so that a shared last word does not make two texts near-duplicates.
    """
    words = Words.of(texts)
    shingle_hashes = (
        window_hashes(hashes, 4)[: max(len(hashes) - 3, 1)]
        for hashes in np.split(words.hashes(), words.offsets[1:-1])
    )
    return [
        np.array([hashes.min(initial=2**64 - 1) for hashes in shingle_hashes]).view(
            np.int64
        )
    ]


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Batch]]]:
    """Yield the shard id and batches for each run of consecutive rows in the same shard."""

    def split_at_shard_boundaries() -> Iterator[pa.RecordBatch]:
        for rows in batches:
            starts = np.flatnonzero(run_starts(rows["shard"].to_numpy()))
            yield from map(rows.slice, starts, np.diff(starts, append=len(rows)))

    for shard_id, shard_batches in groupby(
        split_at_shard_boundaries(), lambda rows: rows["shard"][0].as_py()
    ):
        yield shard_id, (batch for rows in shard_batches for batch in Batch.cut(rows))


def _aggregate_key_weights(keys: list[np.ndarray], batch: Batch) -> np.ndarray:
    """Return three rows: a batch's distinct keys, and the total and positive weights of the texts containing each."""
    distinct_keys = [
        sorted_keys[run_starts(sorted_keys)]
        for sorted_keys in (np.sort(text_keys, axis=None) for text_keys in keys)
    ]
    weights = np.ceil(batch.weights * _FIXED_POINT_SCALE).astype(np.int64)
    key_weights = np.repeat(
        [weights, weights * batch.labels], list(map(len, distinct_keys)), axis=1
    )
    return _sum_by_key(
        np.vstack([np.concatenate(distinct_keys).astype(np.int64), key_weights])
    )


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    records = records.take(np.argsort(records[0]), axis=1)
    starts = np.flatnonzero(run_starts(records[0]))
    return np.vstack([records[0, starts], np.add.reduceat(records[1:], starts, axis=1)])


def _partition_hash(kind: str, records: np.ndarray) -> np.ndarray:
    return mix64(records[0].astype(np.uint64))
