"""Find passages shared across documents using prefix doubling (Karp, Miller and Rosenberg, 1972).

A word window can occur in two documents only if both of its halves do. Only the first level therefore scans every
window. Each later level checks windows formed from two matches of the previous level, until no matches remain.

Windows are grouped by hash. Pruning levels use a short hash, since a collision only adds a false-positive candidate,
while the final level uses 128 bits. Both before and after the shuffle, all occurrences of a window outside its
earliest document are resolved locally. However many documents contain a passage, it costs one record per batch and
needs no more task memory than a rare passage.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import (
    as_lists,
    mix64,
    sizes_to_offsets,
    element_row_indices,
    row_sums,
    run_starts,
    concat_ranges,
)
from flowsieve.llm.corpus import (
    batch_slices,
    eager_shuffle_cleanup,
    text_or_empty,
    with_arrow_columns,
)
from flowsieve.llm.packed_shuffle import (
    SHUFFLE_BLOCK_SCHEMA,
    RECORDS_PER_BUCKET,
    Route,
    group_by_bucket,
)
from flowsieve.llm.words import Words, window_hashes
from flowsieve.operators.skew import lookup_join
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import write_scratch_table

register_pickle_by_value(__name__)

# Record field indices. An occurrence has the first three fields, and a window appends its hashes.
_RANK, _VARIANT, _POSITION, _HASH = range(4)
_TEXT_KEY = ["_rank", "_variant"]

_BATCH_BYTES = 4 << 20
_TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class _SearchLevel:
    """A search for windows of ``length`` words whose prefix and suffix of ``shorter`` words both matched.

    The final level (``decides``) marks windows found in an earlier document; other levels mark all shared windows.
    """

    length: int
    shorter: int | None
    decides: bool
    route: Route

    @property
    def hash_bits(self) -> int:
        """Hash width in bits, sized for a false-positive rate of about 0.1% on pruning levels."""
        return (
            64
            if self.decides
            else min(64, (self.route.buckets * RECORDS_PER_BUCKET).bit_length() + 10)
        )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    All rows are preserved. ``text`` becomes the remaining words, joined by single spaces. ``n_words``, ``n_removed``
    and ``removed_spans`` (start word and length) refer to the input and overwrite columns with those names. Windows
    are matched against the original input, and repeats within a document are kept. Null text is treated as empty.
    Null ids sort last, and rows with the same id are not deduplicated against each other. Columns named ``_rank``,
    ``_variant`` or ``_marks`` are dropped; all others are preserved.
    """
    keyed_df, estimated_words = _add_text_keys(docs)
    lengths = [
        *takewhile(
            lambda length: length < window_words, _doubling_lengths(first_length)
        ),
        window_words,
    ]
    *_, (_, masks_df) = _search_levels(
        keyed_df, estimated_words, lengths, deciding_length=window_words
    )
    schema = "text STRING, n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, size: BIGINT>>"
    remove_windows = partial(_remove_masked_windows, window_words=window_words)
    masked_df = _join_masks(keyed_df, masks_df, "left")
    return with_arrow_columns(
        masked_df, remove_windows, schema, text_or_empty(), F.col("_marks")
    ).drop(*_TEXT_KEY, "_marks")


def longest_shared_passages(docs: DataFrame, first_length: int = 8) -> DataFrame:
    """Return the longest matching window length for each ``doc_id`` that shares a ``first_length``-word passage.

    The longest shared passage is shorter than twice ``shared_words`` and, barring a rare short-hash collision, at
    least ``shared_words`` long. Documents with a null id are excluded.
    """
    keyed_df, estimated_words = _add_text_keys(docs.select("doc_id", "text"))
    levels = _search_levels(keyed_df, estimated_words, _doubling_lengths(first_length))
    match_dfs = (
        masks_df.select("_rank", F.lit(length).alias("shared_words"))
        for length, masks_df in levels
    )
    longest_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("_rank")
        .agg(F.max("shared_words").alias("shared_words"))
    )
    return longest_df.withColumnRenamed("_rank", "doc_id").join(
        docs, "doc_id", "left_semi"
    )


def _doubling_lengths(first_length: int) -> Iterator[int]:
    return (first_length << doublings for doublings in count())


def _add_text_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with text key columns added, and an estimated word count for sizing the buckets.

    ``_variant`` distinguishes different texts with the same id. It is 0 for all other rows, so it is cheap to shuffle.
    """
    docs = docs.drop(*_TEXT_KEY, "_marks").withColumn(
        "_rank", F.coalesce("doc_id", F.lit(2**63 - 1))
    )
    text_hash = F.xxhash64(text_or_empty())
    stats_df = docs.groupBy("_rank").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("_variant"),
        F.sum(F.octet_length("text")).alias("size"),
    )
    stats_df = write_scratch_table(stats_df, "census")
    num_conflicting_ids, total_bytes = stats_df.agg(
        F.count_if("_variant"), F.sum("size")
    ).first()
    flagged_df = lookup_join(
        docs,
        stats_df.where("_variant").drop("size"),
        ["_rank"],
        32 * num_conflicting_ids,
        "left",
    )
    keyed_df = flagged_df.withColumn(
        "_variant", F.when(F.col("_variant"), text_hash).otherwise(0)
    )
    return keyed_df, (total_bytes or 0) // _TYPICAL_WORD_BYTES


def _search_levels(
    keyed_df: DataFrame,
    num_candidates: int,
    lengths: Iterable[int],
    deciding_length: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its materialized masks (one bit per word of each matching text) until nothing matches."""
    spark, prev_length = keyed_df.sparkSession, None
    candidates_df = texts_df = keyed_df.select(
        *_TEXT_KEY, text_or_empty().alias("text")
    )
    for length in lengths:
        route = Route.plan(spark, num_candidates, _partition_hash)
        level = _SearchLevel(length, prev_length, length == deciding_length, route)
        # A match's target partition depends on its batch, so a retried task must produce the same batches.
        sorted_df = candidates_df.sortWithinPartitions(*_TEXT_KEY)
        windows_df = route.deliver(
            sorted_df.mapInArrow(
                partial(_emit_windows, level=level), SHUFFLE_BLOCK_SCHEMA
            )
        )
        matches_df = route.deliver(
            windows_df.mapInArrow(
                partial(_reduce_windows, level=level), SHUFFLE_BLOCK_SCHEMA
            )
        )
        masks_df = matches_df.mapInArrow(
            _build_masks, "_rank BIGINT, _variant BIGINT, _marks BINARY, marked BIGINT"
        )
        with eager_shuffle_cleanup(spark):
            masks_df = write_scratch_table(masks_df, "marks")
        yield length, masks_df
        num_candidates = masks_df.agg(F.sum("marked")).first()[0]
        if not num_candidates:
            return
        candidates_df = _join_masks(
            texts_df, masks_df.where(F.col("marked") > 1), "inner"
        )
        prev_length = length


def _join_masks(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    return texts.join(marks.drop("marked").hint("shuffle_hash"), _TEXT_KEY, how)


def _emit_windows(
    batches: Iterator[pa.RecordBatch], level: _SearchLevel
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"], _BATCH_BYTES)
    ):
        windows = _build_candidate_windows(texts, level)
        is_match, is_earliest = _resolve_windows(windows, level)
        batch_hash = int(_partition_hash("survivors", windows[:, :1]).sum())
        yield level.route.send(
            "survivors", windows[:_HASH].compress(is_match, axis=1), batch_hash
        )
        yield level.route.send(
            "windows", windows.compress(is_earliest, axis=1), batch_hash
        )


def _build_candidate_windows(texts: pa.RecordBatch, level: _SearchLevel) -> np.ndarray:
    words = Words.of(texts["text"])
    if level.shorter is None:
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - level.length + 1, 0)
        )
    else:
        mask = _unpack_masks(texts["_marks"], words)
        step = level.length - level.shorter
        starts = np.flatnonzero(mask[:-step] & mask[step:])
    rows = element_row_indices(words.counts)[starts]
    in_bounds = starts + level.length <= words.offsets[rows + 1]
    starts, rows, word_hashes = starts[in_bounds], rows[in_bounds], words.hashes()
    hashes = (
        window_hashes(word_hashes, level.length, seed)[starts]
        for seed in range(1 + level.decides)
    )
    keys = (texts[name].to_numpy()[rows] for name in _TEXT_KEY)
    truncated_hashes = (
        (values >> 64 - level.hash_bits).view(np.int64) for values in hashes
    )
    return np.array([*keys, starts - words.offsets[rows], *truncated_hashes])


def _resolve_windows(
    windows: np.ndarray, level: _SearchLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for confirmed matches and for occurrences in each window's earliest document seen so far."""
    order = np.argsort(windows[_HASH])
    is_group_start = run_starts(*(hashes[order] for hashes in windows[_HASH:]))
    if level.decides and (is_group_start != run_starts(windows[_HASH, order])).any():
        order = np.lexsort(windows[_HASH:])
        is_group_start = run_starts(*(hashes[order] for hashes in windows[_HASH:]))
    has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
    order, starts = order[has_duplicate], np.flatnonzero(is_group_start[has_duplicate])
    ranks = windows[_RANK, order]
    sizes = np.diff(starts, append=len(order))
    in_later_doc = ranks > np.repeat(np.minimum.reduceat(ranks, starts), sizes)

    is_match = np.zeros(len(is_group_start), dtype=bool)
    is_earliest = np.ones(len(is_group_start), dtype=bool)
    text_keys = ranks ^ windows[_VARIANT, order]
    is_shared = np.minimum.reduceat(text_keys, starts) != np.maximum.reduceat(
        text_keys, starts
    )
    is_match[order] = in_later_doc if level.decides else np.repeat(is_shared, sizes)
    is_earliest[order] = ~in_later_doc
    return is_match, is_earliest


def _reduce_windows(
    batches: Iterator[pa.RecordBatch], level: _SearchLevel
) -> Iterator[pa.RecordBatch]:
    for bucket, chunks in group_by_bucket(batches):
        windows = is_earliest = None
        for kind, records in chunks:
            if kind == "windows":
                windows = (
                    records
                    if windows is None
                    else np.hstack([windows.compress(is_earliest, axis=1), records])
                )
                is_match, is_earliest = _resolve_windows(windows, level)
                records = windows[:_HASH].compress(is_match, axis=1)
            yield level.route.send("survivors", records, bucket)


def _partition_hash(kind: str, records: np.ndarray) -> np.ndarray:
    """Return the partitioning hash: the window hash for windows, or the text key hash for matches."""
    return (
        records[_HASH]
        if kind == "windows"
        else mix64((records[_RANK] ^ records[_VARIANT]).view(np.uint64))
    )


def _build_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in group_by_bucket(batches):
        ranks, variants, positions = reduce(
            _distinct_union, (records for _, records in chunks)
        )
        runs = np.flatnonzero(run_starts(ranks, variants))
        order = np.lexsort([variants[runs], ranks[runs]])
        is_group_start = run_starts(ranks[runs[order]], variants[runs[order]])
        group_ids = np.empty_like(order)
        group_ids[order] = np.cumsum(is_group_start) - 1
        group_ids = np.repeat(group_ids, np.diff(runs, append=len(ranks)))
        first_indices = runs[order[is_group_start]]

        sizes = np.zeros(len(first_indices), dtype=np.int64)
        np.maximum.at(sizes, group_ids, positions // 8 + 1)
        offsets = sizes_to_offsets(sizes)
        bits = np.zeros(8 * offsets[-1], dtype=bool)
        bits[8 * offsets[group_ids] + positions] = True
        packed = np.packbits(bits)
        masks = [mask.tobytes() for mask in np.split(packed, offsets[1:-1])]
        columns = [
            ranks[first_indices],
            variants[first_indices],
            masks,
            row_sums(np.bitwise_count(packed), offsets),
        ]
        yield pa.record_batch(columns, [*_TEXT_KEY, "_marks", "marked"])


def _distinct_union(records: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Merge and deduplicate records so that matches emitted by duplicate input rows do not accumulate."""
    combined = np.hstack([records, more])
    combined = combined.take(np.lexsort(combined[::-1]), axis=1)
    return combined.compress(run_starts(*combined), axis=1)


def _unpack_masks(marks: pa.Array, words: Words) -> np.ndarray:
    """Return a boolean mask over the batch's words that is true where a matching window starts."""
    packed = [mask or b"" for mask in marks.to_pylist()]
    offsets = 8 * sizes_to_offsets([len(mask) for mask in packed])
    set_bits = np.flatnonzero(
        np.unpackbits(np.frombuffer(b"".join(packed), dtype=np.uint8)).view(bool)
    )
    word_mask = np.zeros(words.offsets[-1], dtype=bool)
    word_mask[
        set_bits
        + np.repeat(
            (words.offsets - offsets)[:-1], np.diff(np.searchsorted(set_bits, offsets))
        )
    ] = True
    return word_mask


def _remove_masked_windows(
    texts: pa.Array, marks: pa.Array, window_words: int
) -> Sequence:
    words = Words.of(texts)
    starts = np.flatnonzero(_unpack_masks(marks, words))
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    is_span_start = run_starts(rows) | (np.diff(starts, prepend=0) > window_words)
    span_starts = starts[is_span_start]
    rows = rows[is_span_start]
    span_sizes = starts[np.roll(is_span_start, -1)] + window_words - span_starts

    is_removed = np.zeros(words.offsets[-1], dtype=bool)
    is_removed[concat_ranges(span_starts, span_sizes)] = True
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[rows], span_sizes], ["start", "size"]
    )
    spans_per_text = as_lists(spans, np.bincount(rows, minlength=len(texts)))
    return (
        words.joined(~is_removed),
        words.counts,
        row_sums(is_removed, words.offsets),
        spans_per_text,
    )
