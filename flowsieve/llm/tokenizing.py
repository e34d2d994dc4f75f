"""Tokenize text with a word-level cache, so that a worker encodes each distinct word roughly once."""

import os
from collections.abc import Callable, Sequence
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowsieve.llm.arrays import as_lists, sizes_to_offsets, concat_ranges, take_rows
from flowsieve.llm.corpus import cache_per_worker
from flowsieve.llm.words import Words, classify_bytes
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Larger batches contain a higher share of repeated words.
TOKENIZER_BATCH_BYTES = 6 << 20

_WORDS_PER_CALL = 256
# Token id budget per word of cache capacity, which bounds memory use when words are very long.
_IDS_PER_WORD = 8
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#*$%&"))


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from a local directory (default: ``TOKENIZER_DIR``). Executors do not need a copy."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def flatten_ids(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count per row."""
    return np.fromiter(chain.from_iterable(rows), np.int32), np.fromiter(
        map(len, rows), np.int64, len(rows)
    )


class WordCache:
    """Cache of token ids for up to about ``capacity`` words. When full, it evicts the newer, less frequent half.

    Lookups search sorted hashes and then compare the words, so a collision costs time but never returns wrong ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        capacity: int = 1_500_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, dtype=np.int32)
        self._offsets = np.zeros(1, dtype=np.int64)
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._numbers = np.zeros(0, dtype=np.int32)

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order and the token count per text. ``offsets`` are text boundaries in ``words``."""
        if (
            len(self._words) > self._capacity
            or len(self._ids) > _IDS_PER_WORD * self._capacity
        ):
            self._keep(
                min(
                    self._capacity,
                    int(np.searchsorted(self._offsets, _IDS_PER_WORD * self._capacity)),
                )
                // 2
            )
        dict_array = words.dictionary_encode()
        cache_indices = self._numbers_of(dict_array.dictionary)
        dict_indices = dict_array.indices.to_numpy()
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        ids_per_word = as_lists(self._ids[concat_ranges(starts, sizes)], sizes).take(
            dict_indices
        )
        return ids_per_word.values.to_numpy(), np.diff(
            ids_per_word.offsets.to_numpy()[offsets]
        ).astype(np.int64)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and inserting any cache misses."""
        hashes = Words.unsplit(words).hashes()
        order = np.argsort(hashes)
        cache_indices = np.full(len(words), -1, dtype=np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        if len(self._words):
            cache_indices[order] = self._numbers.take(positions, mode="clip")
            cache_indices[
                pc.not_equal(self._words.take(cache_indices), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1

        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        ids, sizes = self._encode_words(new_words.to_pylist())
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), np.append(
            self._ids, ids
        )
        self._offsets = np.append(
            self._offsets[:-1], self._offsets[-1] + sizes_to_offsets(sizes)
        )
        order, positions = order[is_miss[order]], positions[is_miss[order]]
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._numbers = np.insert(self._numbers, positions, cache_indices[order])
        return cache_indices

    def _keep(self, count: int) -> None:
        self._words, self._offsets = self._words[:count], self._offsets[: count + 1]
        self._ids, keep_mask = self._ids[: self._offsets[-1]], self._numbers < count
        self._hashes, self._numbers = self._hashes[keep_mask], self._numbers[keep_mask]


def library_encoder(
    spark: SparkSession, tokenizer_json: bytes, by_word: bool = False
) -> Callable:
    """Return a function that encodes texts on executors with the ``tokenizers`` library, adding no special tokens.

    The function returns the flattened token ids and the token count per text. ``by_word`` produces the same ids
    several times faster, provided the tokenizer drops whitespace and never merges a letter with trailing punctuation.
    """
    get_encoder = cache_per_worker(spark, _LibraryEncoder, tokenizer_json)
    return lambda texts: (
        get_encoder().by_word(texts)
        if by_word
        else get_encoder().each(texts.to_pylist())
    )


class _LibraryEncoder:
    def __init__(self, tokenizer_json: bytes):
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word, self._cache = np.array(
            [token.endswith(suffix) for token in tokens]
        ), WordCache(self._together)

    def each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts, 16)
        )
        return flatten_ids(
            [encoding.ids for encodings in encoded_batches for encoding in encodings]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        punctuation_positions = np.flatnonzero(
            classify_bytes(words.data, _IS_PUNCTUATION)
        )
        words = words.cut_at(
            punctuation_positions[_IS_LETTER[words.data[punctuation_positions - 1]]]
        )
        return self._cache.encode(words.strings(), words.offsets)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, joining alphabetic ones into batches because call overhead costs as much as encoding a word.
        Split each batch on end-of-word tokens, falling back to per-word encoding unless there is one per word.
        """
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        results = [self.each(list(compress(words, ~is_alpha)))]
        for batch in batched(compress(words, is_alpha), _WORDS_PER_CALL):
            ids, _ = self.each([" ".join(batch)])
            ends = np.flatnonzero(self._ends_word[ids])
            results.append(
                (ids, np.diff(ends, prepend=-1))
                if len(ends) == len(batch)
                else self.each(list(batch))
            )
        ids, sizes = map(np.concatenate, zip(*results, strict=True))
        return take_rows(ids, sizes, np.argsort(np.argsort(is_alpha, kind="stable")))
