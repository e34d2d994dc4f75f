"""Shuffle small integer records, such as one per corpus word, by packing many into each Spark row.

Using one row per record would cost several times the record's size. Records are instead stored as a matrix with one
row per field, and those for the same bucket are shuffled as one compressed, XOR-delta-encoded block. With very many
buckets, a batch would have only a record or two per bucket, so records are routed in multiple hops, one digit of
the bucket id per shuffle. This keeps blocks large at any corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.arrays import run_starts
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SHUFFLE_BLOCK_SCHEMA = "bucket BIGINT, kind STRING, size BIGINT, fields ARRAY<BINARY>"
RECORDS_PER_BUCKET = 700_000
MAX_FAN_OUT = 512


@dataclass(frozen=True)
class Route:
    """A shuffle plan for ``fan_out ** hops`` buckets. ``address(kind, records)`` returns the bucketing hashes."""

    partitions: int
    fan_out: int
    hops: int
    address: Callable[[str, np.ndarray], np.ndarray]

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        records: int,
        address: Callable[[str, np.ndarray], np.ndarray],
    ) -> "Route":
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = partitions * (1 + records // (partitions * RECORDS_PER_BUCKET))
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= buckets)
        return cls(partitions, math.ceil(buckets ** (1 / hops)), hops, address)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def send(
        self, kind: str, records: np.ndarray, source_id: int, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack records into ``SHUFFLE_BLOCK_SCHEMA`` rows. Vary ``source_id`` by sender to avoid skew between hops."""
        modulus = self.fan_out ** (hop + 1)
        bucket_ids = (self.address(kind, records) % modulus).astype(np.int64)
        order = np.argsort(
            (bucket_ids // self.fan_out**hop if hop else bucket_ids).astype(np.uint16),
            kind="stable",
        )
        starts = np.flatnonzero(run_starts(bucket_ids[order]))
        groups = np.hsplit(records.take(order, axis=1), starts)[1:]
        compressor = zstandard.ZstdCompressor(level=1)
        packed = [
            [compressor.compress(_encode_byte_planes(field)) for field in group]
            for group in groups
        ]
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]]
                + source_id % self.buckets // modulus * modulus,
                "kind": pa.repeat(kind, len(groups)),
                "size": np.diff(starts, append=len(order)),
                "fields": pa.array(packed, pa.list_(pa.binary())),
            }
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks from ``send`` to their final buckets, which are spread evenly over the shuffle partitions."""
        for hop in range(self.hops):
            if hop:
                blocks = blocks.mapInArrow(
                    partial(self._change_over, hop=hop), SHUFFLE_BLOCK_SCHEMA
                )
            repartitioned = blocks.repartitionById(
                self.partitions, (F.col("bucket") % self.partitions).cast("int")
            )
            blocks = repartitioned.sortWithinPartitions("bucket")
        return blocks

    def _change_over(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        for bucket, chunks in group_by_bucket(batches):
            yield from (
                self.send(kind, records, bucket, hop) for kind, records in chunks
            )


def group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[str, np.ndarray]]]]:
    """Yield each bucket of a partition from ``deliver`` with its records, grouped by kind in bounded-size chunks."""
    row_batches = (
        batch.slice(start, 64).to_pylist()
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    for bucket, blocks in groupby(
        chain.from_iterable(row_batches), lambda block: block["bucket"]
    ):
        yield bucket, _unpack_blocks(blocks)


def _unpack_blocks(blocks: Iterator[dict]) -> Iterator[tuple[str, np.ndarray]]:
    buffers, size = defaultdict(list), 0
    for block in chain(blocks, [None]):
        if block is None or size > 2 * RECORDS_PER_BUCKET:
            yield from ((kind, np.hstack(buffers.pop(kind))) for kind in list(buffers))
            size = 0
        if block:
            buffers[block["kind"]].append(
                np.array(
                    [
                        _decode_byte_planes(field, block["size"])
                        for field in block["fields"]
                    ]
                )
            )
            size += block["size"]


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode the first value, then the XOR deltas between consecutive values in as few byte planes as possible."""
    deltas = (values[1:] ^ values[:-1]).astype("<u8")
    n_planes = (int(deltas.max(initial=0)).bit_length() + 7) // 8
    return (
        values[:1].astype("<i8").tobytes()
        + deltas.view(np.uint8).reshape(-1, 8).T[:n_planes].copy().tobytes()
    )


def _decode_byte_planes(packed: bytes, size: int) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8)
    delta_bytes = np.zeros((size, 8), dtype=np.uint8)
    delta_bytes[0] = data[:8]
    for plane, start in enumerate(range(8, len(data), max(size - 1, 1))):
        delta_bytes[1:, plane] = data[start : start + size - 1]
    return np.bitwise_xor.accumulate(delta_bytes.view("<i8")[:, 0])
