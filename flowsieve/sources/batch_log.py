"""Append-only tables of numbered batches, where amortised write cost scales with batch size rather than table size.

Segments use tiered compaction, following the base-8 digits of the batch count. Most batches are written as their own
small segment. Every eighth is merged with the previous seven into a segment at the next level, every 64th compacts
two levels, and so on. Write amplification and the number of segments read are thus logarithmic in the batch count.

Compacted segments stay on disk until a later batch reuses their directory, so always read through this module.
Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import quote_all
from flowsieve.sources import storage
from flowsieve.sources.tables import create_small_dataframe

FAN_IN = 8

# Maximum number of hashes to push down as an IN filter, which enables page skipping. Larger sets use a join.
_LISTED_HASHES = 1_000


@dataclass(frozen=True)
class BatchLog:
    """A log of Parquet segments, sorted within files by ``order``. ``condense`` may reduce rows during compaction."""

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]
    condense: Callable[[DataFrame], DataFrame] | None = None

    def __len__(self) -> int:
        """Return the number of committed batches."""
        markers = storage.glob_names(
            self.spark, f"{self.path}/segment-*/_batches-*[0-9]"
        )
        return max(
            (int(marker.removeprefix("_batches-")) for marker in markers), default=0
        )

    def segments(self) -> list[str]:
        """Return the segment paths for all committed batches, oldest first."""
        return self._segments(len(self))

    def read(self, segments: list[str] | None = None) -> DataFrame:
        return self._scan(self.segments() if segments is None else segments)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch with this zero-based ID. Idempotent: an already committed batch is left unchanged."""
        num_committed = len(self)
        if batch_id > num_committed:
            raise ValueError(
                f"{self.path} has {num_committed} batches and cannot take batch {batch_id}"
            )
        if batch_id < num_committed:
            return
        *unchanged, target = self._segments(batch_id + 1)
        rows = rows.select(quote_all(self.schema.names))
        if segments_to_compact := self._segments(batch_id)[len(unchanged) :]:
            rows = rows.union(self._scan(segments_to_compact))
            rows = self.condense(rows) if self.condense else rows.hint("rebalance")
        rows.sortWithinPartitions(*self.order).write.parquet(target, mode="overwrite")
        storage.write_text(self.spark, f"{target}/_batches-{batch_id + 1}", "")

    def _segments(self, num_batches: int) -> list[str]:
        """Return the segment paths for a log of ``num_batches`` batches, oldest first."""
        paths, level = [], 0
        while num_batches:
            num_batches, used_slots = divmod(num_batches, FAN_IN)
            paths[:0] = [
                f"{self.path}/segment-{level}-{slot}" for slot in range(used_slots)
            ]
            level += 1
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def semi_join_on_hash(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return rows of ``df`` whose ``_hash`` is in ``lookup_df``, shuffling them only if ``lookup_df`` is large."""
    hashes = lookup_df.select("_hash").distinct()
    hash_literals = [str(value) for (value,) in hashes.take(_LISTED_HASHES + 1)]
    if len(hash_literals) > _LISTED_HASHES:
        return df.join(hashes, "_hash", "left_semi")
    return (
        df.where(F.expr(f"_hash IN ({', '.join(hash_literals)})"))
        if hash_literals
        else df.limit(0)
    )
