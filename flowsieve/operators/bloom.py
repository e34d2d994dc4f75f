"""Bloom filtering to avoid shuffling wide rows when only a few of them can match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import column
from flowsieve.sources.scratch import Workspace

# Filter size in 64-bit words. Each key sets a few bits in one word. Ten million keys give about 20% false positives.
FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 3


def is_selective(key_count: int) -> bool:
    """Return whether ``key_count`` keys set at most half of the filter's bits, keeping the false positive rate low."""
    return key_count * _BITS_PER_KEY <= FILTER_WORDS * 64 // 2


def split_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_column: str,
    workspace: Workspace | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys_df`` on ``key_column``. Null matches null.

    A Bloom filter of bounded size is broadcast, so ``df`` is not shuffled. The possible matches still need an exact
    check: more keys mean more false positives, which affects performance but not correctness.
    If a workspace is given, the filter is materialised there once instead of being recomputed for every action.
    """
    key_hash = F.xxhash64(column(key_column).cast("string"))
    word_idx = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 40 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    if workspace:
        bloom_filter = workspace.store(bloom_filter, "filter")
    joined_df = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask
    return joined_df.where(might_match).drop(*bloom_filter.columns), joined_df.where(
        ~might_match
    ).drop(*bloom_filter.columns)
