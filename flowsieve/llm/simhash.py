"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point similarity join (Afrati et al., 2012).

Fingerprints within Hamming distance 3 differ by at most one bit in one of their 32-bit halves. The anchors of a half
form a covering code of radius 1: the perfect Hamming code on 31 bits, with the remaining bit unconstrained. Each
fingerprint is indexed under one home anchor per half (the build side) and probes all anchors within the covering
radius plus one bit, 17 per half (the probe side). Two near-duplicates therefore always appear together at either
one's home anchor, where the full fingerprints are compared. A single code over all 64 bits would need about ten
thousand copies of each fingerprint instead of 34.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.graph.components import connected_components
from flowsieve.llm.arrays import slice_by_size, element_row_indices, concat_ranges
from flowsieve.llm.corpus import row_key, text_or_empty, with_arrow_columns
from flowsieve.llm.words import Words
from flowsieve.operators.skew import SALT_COLUMN, HotKeys, salted_join
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import write_scratch_table

register_pickle_by_value(__name__)

MAX_DISTANCE = 3

_SEED = 42
_PAIRS_PER_BATCH = 1 << 20
# Bit p of a half has syndrome p, so bit 0 is unconstrained. Each mask selects the bits of one parity check.
_PARITY_MASKS = [
    sum(1 << bit for bit in range(32) if bit >> check & 1) for check in range(5)
]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased. Text shorter than ``shingle_words`` is one shingle; text with no words hashes to 0.
    """
    return with_arrow_columns(
        docs,
        partial(_compute_fingerprints, width=shingle_words),
        "fingerprint BIGINT",
        text_or_empty(),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each input row. Other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and is null only if all of its ids are null. Null and empty texts share fingerprint 0,
    so they belong to the same group.
    """
    doc_fingerprints, representatives = _compute_groups(
        docs, shingle_words, max_distance
    )
    return salted_join(doc_fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest ``doc_id``, nulls last.

    Ties, including duplicate rows, are resolved by row content, so the result is deterministic.
    """
    _, representatives = _compute_groups(docs, shingle_words, max_distance)
    keyed_df = docs.select(row_key().alias("leader"), F.struct("*").alias("row"))
    tie_breaker = F.to_json(F.col("row").dropFields("text"))
    deduped_df = keyed_df.groupBy("leader").agg(
        F.min_by("row", tie_breaker).alias("row")
    )
    return deduped_df.join(
        representatives.select("leader").distinct().hint("shuffle_hash"), "leader"
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all matching pairs.

    Each task emits a spanning forest of the pairs it finds, so the edge count of a dense cluster is linear in its
    size. Skewed anchors are split into tiles by salting both the build and probe sides across several tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the anchors cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    build_df = _explode_anchors(fingerprints, flips=[0])
    probe_df = _explode_anchors(
        fingerprints, flips=[0, *(1 << bit for bit in range(32) if max_distance > 1)]
    )
    build_hot_keys = HotKeys.find(build_df, ["anchor"])
    probe_hot_keys = HotKeys.find(probe_df, ["anchor"])
    build_df = _merge_salt_into_tile(
        probe_hot_keys.replicate(
            _merge_salt_into_tile(build_hot_keys.scatter(build_df, ["anchor"])),
            ["anchor"],
        )
    )
    probe_df = _merge_salt_into_tile(
        probe_hot_keys.scatter(
            _merge_salt_into_tile(build_hot_keys.replicate(probe_df, ["anchor"])),
            ["anchor"],
        )
    )
    combined_df = build_df.withColumn("visits", F.lit(False)).unionByName(
        probe_df.withColumn("visits", F.lit(True))
    )
    # The sort is a total order, so a retried task emits the same spanning forest.
    sorted_df = (
        combined_df.drop("anchor")
        .repartition("tile")
        .sortWithinPartitions("tile", "visits", "fingerprint")
    )
    return sorted_df.mapInArrow(
        partial(_compare_at_anchors, max_distance=max_distance), "a BIGINT, b BIGINT"
    ).distinct()


def _compute_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's group representative key (``leader``)."""
    keyed_df = with_fingerprints(
        docs.select(row_key().alias("key"), "text"), shingle_words
    )
    doc_fingerprints = write_scratch_table(keyed_df.drop("text"), "fingerprints")
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = write_scratch_table(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )

    edges = link_fingerprints(distinct_df.select("fingerprint"), max_distance).select(
        _to_hex("a"), _to_hex("b")
    )
    components = connected_components(write_scratch_table(edges, "links")).select(
        "address", "component_id"
    )
    labeled_df = (
        distinct_df.select(_to_hex("fingerprint"), "first")
        .join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    labeled_df = write_scratch_table(labeled_df, "components")
    min_keys = labeled_df.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    representatives = salted_join(labeled_df, min_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    return doc_fingerprints.select("key", _to_hex("fingerprint")), representatives


def _to_hex(col_name: str) -> Column:
    return F.lpad(F.lower(F.hex(col_name)), 16, "0").alias(col_name)


def _compute_fingerprints(texts: pa.Array, width: int) -> Sequence:
    words = Words.of(Words.of(pc.ascii_lower(texts)).joined())
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    first_word_idx = concat_ranges(words.offsets[:-1], shingle_counts)
    last_word_idx = first_word_idx + np.repeat(
        np.minimum(words.counts, width) - 1, shingle_counts
    )
    hashes = words.xxh64(words.starts[first_word_idx], words.ends[last_word_idx], _SEED)

    bin_offsets = element_row_indices(shingle_counts) * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def _explode_anchors(fingerprints: DataFrame, flips: list[int]) -> DataFrame:
    """XOR each half with each mask in ``flips`` and return one row per fingerprint and resulting home anchor."""
    side, half, flip, syndrome = map(F.col, ("side", "half", "flip", "syndrome"))
    halves = F.array(
        F.col("fingerprint").bitwiseAND(0xFFFFFFFF),
        F.shiftrightunsigned("fingerprint", 32),
    )
    flipped = half.bitwiseXOR(flip)
    parity_bits = (
        F.bit_count(flipped.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(_PARITY_MASKS)
    )
    correction = F.call_function(
        "shiftleft", F.lit(1).cast("long"), syndrome
    ).bitwiseAND(-2)
    # Flipping bit p and correcting bit q gives the same anchor as the reverse, so keep one order to avoid duplicates.
    is_canonical_order = (flip <= 1) | (flip < correction)
    anchor = flipped.bitwiseXOR(correction) * 2 + side
    return (
        fingerprints.select("fingerprint", F.posexplode(halves).alias("side", "half"))
        .withColumn("flip", F.explode(F.lit(flips).cast("array<bigint>")))
        .withColumn("syndrome", sum(parity_bits))
        .where(is_canonical_order)
        .select("fingerprint", anchor.alias("anchor"), anchor.alias("tile"))
    )


def _merge_salt_into_tile(df: DataFrame) -> DataFrame:
    """Hash the salt column, if present, into ``tile``. Hash collisions only cause extra comparisons."""
    return (
        df.withColumn("tile", F.xxhash64("tile", SALT_COLUMN)).drop(SALT_COLUMN)
        if SALT_COLUMN in df.columns
        else df
    )


def _compare_at_anchors(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare build and probe fingerprints within each tile and yield a spanning forest of each batch's matches.

    Input is sorted by tile with build rows first, so only the last tile's build rows carry over to the next batch.
    """
    build_tiles = build_fingerprints = np.zeros(0, dtype=np.int64)
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        is_probe = batch["visits"].to_numpy(zero_copy_only=False)
        carryover_mask = np.isin(build_tiles, tiles[:1])
        build_tiles = np.append(build_tiles[carryover_mask], tiles[~is_probe])
        build_fingerprints = np.append(
            build_fingerprints[carryover_mask], fingerprints[~is_probe]
        )

        values, nodes = np.unique(
            np.append(build_fingerprints, fingerprints[is_probe]), return_inverse=True
        )
        build_nodes, probe_nodes = np.split(nodes, [len(build_fingerprints)])
        starts = np.searchsorted(build_tiles, tiles[is_probe])
        sizes = np.searchsorted(build_tiles, tiles[is_probe], "right") - starts
        roots = np.arange(len(values))
        for chunk in slice_by_size(sizes, _PAIRS_PER_BATCH):
            a = build_nodes[concat_ranges(starts[chunk], sizes[chunk])]
            b = np.repeat(probe_nodes[chunk], sizes[chunk])
            is_match = (
                np.bitwise_count((values[a] ^ values[b]).view(np.uint64))
                <= max_distance
            )
            roots = _union_sets(roots, a[is_match], b[is_match])
        is_non_root = values != values[roots]
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the pairs (``a``, ``b``) and return the smallest member of each element's set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
