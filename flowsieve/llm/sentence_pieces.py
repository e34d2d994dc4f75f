"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

Each task sorts the normalized words that are not yet in its worker's cache. Sorted order is a depth-first traversal
of their trie, so the forward scores along the current path form a stack, and only the characters after the common
prefix with the previous word need to be processed.

A unigram model scores a segmentation by the sum of its piece scores. In a BPE model the scores are merge ranks, and
maximizing their sum does not reproduce the BPE output. However, a segmentation is the BPE output if and only if each
pair of adjacent pieces, encoded on its own, yields the same two pieces (Berglund and van der Merwe, 2023). Allowing
only these transitions leaves a single path, so the same search also returns the correct ids for BPE models.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import inf
from operator import itemgetter
from string import punctuation
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowsieve.llm.arrays import (
    as_lists,
    as_strings,
    sizes_to_offsets,
    row_sums,
    concat_ranges,
    take_rows,
)
from flowsieve.llm.corpus import (
    batch_slices,
    cache_per_worker,
    text_or_empty,
    with_arrow_columns,
)
from flowsieve.llm.tokenizing import WordCache
from flowsieve.llm.words import classify_bytes
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BOUNDARY_MARKER = "▁"

_UNKNOWN_PENALTY = 10
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# These limits bound worker memory usage and do not affect the output ids.
_BATCH_BYTES = 2 << 20
_CACHED_WORDS = 600_000
_MEMO_ENTRIES = 1_000_000


def encode_pieces(docs: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Add or replace ``ids`` and ``n_tokens``, given the contents of a ``.model`` file. Requires no shuffle.

    Null or empty text produces no ids, and there is no limit on word or text length. ``verify`` decodes the ids and
    adds ``round_trip``, which is false where the model's normalization is lossy, such as for a literal ``▁``.
    """
    get_codec = cache_per_worker(docs.sparkSession, PieceCodec, model)

    def encode_batch(texts: pa.Array) -> Sequence:
        ids, token_counts = get_codec().encode(texts)
        id_lists = as_lists(ids, token_counts)
        return (
            [id_lists, token_counts, pc.equal(get_codec().decode(id_lists), texts)]
            if verify
            else [id_lists, token_counts]
        )

    schema = "ids ARRAY<INT>, n_tokens BIGINT" + ", round_trip BOOLEAN" * verify
    return with_arrow_columns(
        docs, encode_batch, schema, text_or_empty(), batch_size=_BATCH_BYTES
    )


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null list is treated as empty, and control ids are skipped. Null and out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_codec = cache_per_worker(df.sparkSession, PieceCodec, model)
    return with_arrow_columns(
        df, lambda id_lists: [get_codec().decode(id_lists)], "text STRING", F.col("ids")
    )


def piece_encoder(spark: SparkSession, model: bytes) -> Callable:
    """Return an encoder for ``TokenStore.write`` that uses the given model."""
    get_codec = cache_per_worker(spark, PieceCodec, model)
    return lambda texts: get_codec().encode(texts)


class Segmenter:
    """Viterbi search over the pieces in ``scores``. With ``by_merges``, the scores are BPE merge priorities."""

    def __init__(self, scores: dict[str, float], by_merges: bool):
        self._scores, self._descend = scores, (
            self._descend_by_merges if by_merges else self._descend_by_scores
        )
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        self._forget()

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Fastest on sorted input. Each unknown character becomes its own piece."""
        if self._remembered > _MEMO_ENTRIES:
            self._forget()
        # One entry per prefix of the current word: (last piece, outgoing transitions, best score).
        path, prev_word = [("", self._steps[""], 0.0)], ""
        for word in words:
            common_prefix_len = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            self._descend(path, word[common_prefix_len:])

            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := path[end][0])
                end -= len(piece)
            pieces.reverse()
            yield pieces

    def _descend_by_scores(self, path: list[tuple], suffix: str) -> None:
        for char in suffix:
            matches = path[-1][1][char]
            candidates = (
                (piece, transitions, path[offset][2] + score)
                for offset, _, (piece, transitions, score) in matches
            )
            path.append(max(candidates, key=itemgetter(2)))

    def _descend_by_merges(self, path: list[tuple], suffix: str) -> None:
        for char in suffix:
            for offset, may_follow, node in path[-1][1][char]:
                if may_follow[path[offset][0]]:
                    break
            path.append(node)

    def _forget(self) -> None:
        """Reset the memoization caches: transitions by (state, character) and BPE compatibility by piece pair."""
        self._remembered = 0
        self._steps = _MemoCache(
            lambda state: _MemoCache(partial(self._endings, state))
        )
        self._may_follow = _MemoCache(
            lambda piece: _MemoCache(partial(self._survive_merging, after=piece))
        )

    def _endings(self, state: str, char: str) -> tuple:
        """Return pieces ending at ``char``, longest first. ``state`` is the longest suffix that is a piece prefix."""
        self._remembered += len(state) + 1
        suffixes = [intern((state + char)[start:]) for start in range(len(state) + 2)]
        transitions = self._steps[
            next(suffix for suffix in suffixes if suffix in self._beginnings)
        ]
        return tuple(
            (
                -len(piece),
                self._may_follow[piece],
                (piece, transitions, self._scores.get(piece, self._unknown_score)),
            )
            for piece in suffixes
            if piece in self._scores or len(piece) == 1
        )

    def _survive_merging(self, before: str, after: str) -> bool:
        self._remembered += 1
        symbols = list(before + after)
        get_priority = self._scores.get
        priorities = [
            get_priority(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while (max_priority := max(priorities, default=-inf)) > -inf:
            merge_idx = priorities.index(max_priority)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del priorities[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(priorities))):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], -inf)
        return symbols == ([before, after] if before else [after])


class PieceCodec:
    """Per-worker encoder and decoder. Uses the SentencePiece library only to load the model and normalize text."""

    def __init__(self, model: bytes):
        self._model = sp = SentencePieceProcessor(model_proto=model)
        pieces = sp.id_to_piece(list(range(len(sp))))
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in vocab
        ):
            raise ValueError("the model has pieces that span words")
        self._segmenter = Segmenter(
            {piece: sp.get_score(i) for piece, i in vocab.items()}, _is_bpe(sp)
        )
        self._ids, self._cache = vocab, WordCache(self._encode_words, _CACHED_WORDS)
        self._joins = np.zeros((256, 256), dtype=bool)
        for pair in {pair for piece in vocab for pair in pairwise(piece.encode())}:
            self._joins[pair] = True
        self._is_sign = np.array(
            [chr(byte) in punctuation and chr(byte) in vocab for byte in range(256)]
        )
        self._byte_ids = {
            int(piece[3:5], 16): i for i, piece in enumerate(pieces) if sp.is_byte(i)
        }
        self._is_sign[ord("\n")] = bool(self._byte_ids)

        surfaces = [
            (
                b""
                if sp.is_control(i)
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            for i, piece in enumerate(pieces)
        ]
        surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surface_bytes = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self._surface_offsets = sizes_to_offsets([len(surface) for surface in surfaces])
        adds_dummy_prefix = sp.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._has_added_mark = np.array(
            [
                adds_dummy_prefix and piece.startswith(WORD_BOUNDARY_MARKER)
                for piece in pieces
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text.

        A word is a run of boundary markers plus the text up to the next marker. Words are also split at punctuation
        or newlines where no piece spans the split, which gives far fewer distinct words without changing the output.
        """
        normalized = [
            self._model.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), dtype=np.uint8)
        marker = WORD_BOUNDARY_MARKER.encode()
        text_starts = sizes_to_offsets([len(text) for text in normalized])
        marker_starts = np.flatnonzero(data == marker[0])
        marker_starts = marker_starts[
            (data[marker_starts + 1] == marker[1])
            & (data[marker_starts + 2] == marker[2])
        ]
        is_start = np.zeros(len(data) + 1, dtype=bool)
        is_start[
            marker_starts[
                np.diff(marker_starts, prepend=-2 * len(marker)) != len(marker)
            ]
        ] = is_start[text_starts] = True
        punct_positions = np.flatnonzero(classify_bytes(data, self._is_sign))
        for split_points in (
            punct_positions,
            punct_positions[punct_positions + 1 < len(data)] + 1,
        ):
            is_start[
                split_points[~self._joins[data[split_points - 1], data[split_points]]]
            ] = True
        word_starts = np.flatnonzero(is_start)
        return self._cache.encode(
            as_strings(data, word_starts), np.searchsorted(word_starts, text_starts)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        chunks = (
            pa.array(self._decode(id_lists[batch]), pa.string())
            for batch in batch_slices(id_lists, 1 << 18)
        )
        return pa.concat_arrays([pa.array([], pa.string()), *chunks])

    def _decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        ids = np.where((ids >= 0) & (ids < len(self._model)), ids, self._model.unk_id())
        starts = self._surface_offsets[ids]
        sizes = self._surface_offsets[ids + 1] - starts
        byte_offsets = sizes_to_offsets(sizes)
        has_dummy_prefix = self._has_added_mark[ids] & (
            byte_offsets[:-1] == np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
        )
        data = self._surface_bytes.take(
            concat_ranges(starts + has_dummy_prefix, sizes - has_dummy_prefix)
        ).tobytes()
        text_offsets = sizes_to_offsets(
            row_sums(sizes - has_dummy_prefix, offsets)
        ).tolist()
        return [_decode_utf8(data[start:end]) for start, end in pairwise(text_offsets)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sort_order = sorted(range(len(words)), key=words.__getitem__)
        ids = []
        offsets = [0]
        for pieces in self._segmenter.segment(map(words.__getitem__, sort_order)):
            piece_ids = list(map(self._ids.get, pieces))
            ids += self._with_unknowns(pieces) if None in piece_ids else piece_ids
            offsets.append(len(ids))
        return take_rows(
            np.array(ids, dtype=np.int32), np.diff(offsets), np.argsort(sort_order)
        )

    def _with_unknowns(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids with byte fallback. Without byte pieces, consecutive unknowns become one unknown id."""
        ids, unk_id = [], self._model.unk_id()
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids


class _MemoCache(dict):
    """Dictionary that computes and caches missing values on first access."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: object) -> object:
        return self.setdefault(key, self._compute(key))


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect BPE by trying the unigram-only n-best encoding, since the library does not expose the model type."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
