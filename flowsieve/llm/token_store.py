"""Store a corpus as a single entropy-coded sequence of token ids, in ascending ``doc_id`` order.

A store is a directory on any Hadoop file system:

    blocks/         Parquet files of independent rANS blocks, each holding whole documents with their ids and sizes
    manifest.json   the frequency table shared by all blocks, and the sizes that determine each shard's offset

The manifest is written last, so a store without one is incomplete.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.arrays import as_lists, sizes_to_offsets, slice_by_size
from flowsieve.llm.corpus import batch_slices, eager_shuffle_cleanup, text_or_empty
from flowsieve.llm.rans import FrequencyTable, ids_checksum
from flowsieve.llm.tokenizing import TOKENIZER_BATCH_BYTES
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import new_folder
from flowsieve.sources.storage import exists, read_text, write_text
from flowsieve.sources.tables import create_small_dataframe

register_pickle_by_value(__name__)

_INDEX_SCHEMA = "shard INT, offset BIGINT, size BIGINT, doc_ids ARRAY<BIGINT>, doc_sizes ARRAY<BIGINT>"
_RAW_BLOCK_SCHEMA = (
    f"{_INDEX_SCHEMA}, block BINARY, counts ARRAY<STRUCT<id: BIGINT, uses: BIGINT>>"
)
_COMPRESSED_BLOCK_SCHEMA = f"{_INDEX_SCHEMA}, block BINARY"

# Multi-megabyte rows need small row groups with a size check per row, and do not benefit from dictionary encoding.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#block": False,
}


@dataclass(frozen=True)
class TokenStore:
    """An open token store. Reads verify block and segment checksums and fail on corrupt data."""

    blocks: DataFrame
    table: FrequencyTable
    total_ids: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encode: Callable,
        end_id: int,
        ids_per_block: int = 1 << 22,
    ) -> "TokenStore":
        """Tokenize each text once with ``encode``, append ``end_id``, and write the token ids to a new store.

        Null text is treated as empty and produces only ``end_id``. Null ids sort last, ties on id are broken by text
        hash, and duplicate rows are all written. A document that exceeds the block size gets its own block. Other
        columns are ignored, and empty input produces an empty store. Raises ``FileExistsError`` if ``path`` already
        contains a store.
        """
        spark = docs.sparkSession
        if exists(spark, f"{path}/blocks"):
            raise FileExistsError(f"a token store already exists in {path}")
        sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie_break")]
        texts_df = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        partitioned_df = texts_df.withColumn(
            "tie_break", F.xxhash64("text")
        ).repartitionByRange(*sort_keys)
        shards_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", F.spark_partition_id()
        )
        tokenize = partial(
            _build_raw_blocks, encode=encode, end_id=end_id, ids_per_block=ids_per_block
        )
        staging_path = f"{new_folder(spark, 'tokens')}/blocks"
        with eager_shuffle_cleanup(spark):
            shards_df.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA).write.options(
                **_LARGE_ROW_WRITE_OPTIONS
            ).parquet(staging_path)

        raw_df = spark.read.schema(_RAW_BLOCK_SCHEMA).parquet(staging_path)
        table = _build_frequency_table(raw_df)
        compressed_df = raw_df.drop("counts").mapInArrow(
            partial(_compress_blocks, table=table), _COMPRESSED_BLOCK_SCHEMA
        )
        compressed_df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{path}/blocks", compression="none"
        )
        shard_sizes = sorted(map(tuple, raw_df.groupBy("shard").sum("size").collect()))
        manifest = {
            "frequencies": table.frequencies.tolist(),
            "shard_sizes": shard_sizes,
        }
        write_text(spark, f"{path}/manifest.json", json.dumps(manifest))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        manifest = json.loads(read_text(spark, f"{path}/manifest.json"))
        sizes = dict(manifest["shard_sizes"])
        *starts, total_ids = sizes_to_offsets(list(sizes.values())).tolist()
        # Small enough to broadcast: one row per shuffle partition of the write.
        shards_df = F.broadcast(
            create_small_dataframe(
                spark, list(zip(sizes, starts, strict=True)), "shard INT, base BIGINT"
            )
        )
        blocks_df = spark.read.schema(_COMPRESSED_BLOCK_SCHEMA).parquet(
            f"{path}/blocks"
        )
        if (blocks_df.agg(F.sum("size")).first()[0] or 0) != total_ids:
            raise ValueError(f"the blocks of {path} do not add up to its manifest")
        indexed_df = blocks_df.join(shards_df, "shard").withColumn(
            "start", F.col("base") + F.col("offset")
        )
        return cls(
            indexed_df,
            FrequencyTable(np.array(manifest["frequencies"], dtype=np.uint64)),
            total_ids,
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens``, ``ids_crc32`` and optionally ``ids``."""
        schema = (
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
            + ", ids ARRAY<INT>" * with_ids
        )
        return self.blocks.mapInArrow(
            partial(_decode_documents, table=self.table, with_ids=with_ids), schema
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Decode ``[start, stop)`` from the nearest checkpoints into chunks of ``ids`` with their ``start`` offsets."""
        overlapping_df = self.blocks.where(
            (F.col("start") < stop) & (F.col("start") + F.col("size") > start)
        )
        decode_range = partial(
            _decode_token_range, table=self.table, start=start, stop=stop
        )
        return overlapping_df.select("start", "block").mapInArrow(
            decode_range, "start BIGINT, ids ARRAY<INT>"
        )


def _build_frequency_table(raw_df: DataFrame) -> FrequencyTable:
    """Build the frequency table from corpus-wide token counts, collecting at most one row per vocabulary id."""
    totals = raw_df.select(F.inline("counts")).groupBy("id").sum("uses").toArrow()
    ids, counts = (column.to_numpy() for column in totals.columns)
    return FrequencyTable.from_counts(np.bincount(ids, counts))


def _build_raw_blocks(
    batches: Iterator[pa.RecordBatch], encode: Callable, end_id: int, ids_per_block: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"], TOKENIZER_BATCH_BYTES)
    ):
        ids, sizes = encode(docs["text"])
        ids = np.insert(ids, np.cumsum(sizes), end_id)
        sizes = sizes + 1
        starts = sizes_to_offsets(sizes)
        for row_slice in slice_by_size(sizes, ids_per_block):
            block = ids[starts[row_slice.start] : starts[row_slice.stop]]
            counts = np.bincount(block)
            doc_counts = [row_slice.stop - row_slice.start]
            sparse_counts = pa.StructArray.from_arrays(
                [np.flatnonzero(counts), counts[counts > 0]], ["id", "uses"]
            )
            yield pa.record_batch(
                {
                    "shard": docs["shard"][:1],
                    "offset": [offset],
                    "size": [len(block)],
                    "doc_ids": as_lists(docs["doc_id"][row_slice], doc_counts),
                    "doc_sizes": as_lists(sizes[row_slice], doc_counts),
                    "block": [
                        block.astype(
                            "<u2" if len(counts) <= 1 << 16 else "<u4"
                        ).tobytes()
                    ],
                    "counts": as_lists(sparse_counts, [len(sparse_counts)]),
                }
            )
            offset += len(block)


def _compress_blocks(
    batches: Iterator[pa.RecordBatch], table: FrequencyTable
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        raw_block = row["block"][0].as_buffer()
        ids = np.frombuffer(raw_block, f"<u{len(raw_block) // row['size'][0].as_py()}")
        yield row.drop_columns("block").append_column(
            "block", pa.array([table.encode(ids)])
        )


def _decode_documents(
    batches: Iterator[pa.RecordBatch], table: FrequencyTable, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        ids, sizes = (
            table.decode(row["block"][0].as_py()),
            row["doc_sizes"].flatten().to_numpy(),
        )
        starts = sizes_to_offsets(sizes)[:-1]
        columns = {
            "doc_id": row["doc_ids"].flatten(),
            "start": starts + row["start"][0].as_py(),
            "n_tokens": sizes,
            "ids_crc32": [
                ids_checksum(doc_tokens) for doc_tokens in np.split(ids, starts[1:])
            ],
        }
        yield pa.record_batch(
            columns | ({"ids": as_lists(ids, sizes)} if with_ids else {})
        )


def _decode_token_range(
    batches: Iterator[pa.RecordBatch], table: FrequencyTable, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        block_start = row["start"][0].as_py()
        ids = table.decode(
            row["block"][0].as_py(), max(start - block_start, 0), stop - block_start
        )
        yield pa.record_batch(
            {"start": [max(start, block_start)], "ids": as_lists(ids, [len(ids)])}
        )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    )
