"""Vectorized tokenization. Words are stored as offsets into one byte array to avoid a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowsieve.llm.arrays import as_strings, mix64, sizes_to_offsets
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Lookup tables that mark which byte values are word separators.
WHITE_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
NOT_ALPHANUMERIC = np.array(
    [value < 128 and not bytes([value]).isalnum() for value in range(256)]
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    In ``data``, each text is followed by a newline, and text ``t`` starts at ``text_starts[t]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> "Words":
        unsplit = cls.unsplit(texts)
        boundaries = np.flatnonzero(
            np.diff(classify_bytes(unsplit.data, separators), prepend=True)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            unsplit.data,
            unsplit.text_starts,
            starts,
            ends,
            np.searchsorted(starts, unsplit.text_starts),
        )

    @classmethod
    def unsplit(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word."""
        padded = pa.concat_arrays(
            [texts.cast(pa.large_binary()), pa.array([b" " * 8], pa.large_binary())]
        )
        lists = pa.LargeListArray.from_arrays([0, len(padded)], padded)
        data = np.frombuffer(
            pc.binary_join(lists, pa.scalar(b"\n", pa.large_binary()))[0].as_buffer(),
            dtype=np.uint8,
        )
        boundaries = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data,
            boundaries,
            boundaries[:-1],
            boundaries[1:] - 1,
            np.arange(len(boundaries)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def heads(self, size: int = 8) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        hashes = mix64(mix64(self.heads()) + sizes.view(np.uint64))
        over_8_bytes = np.flatnonzero(sizes > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ self._load(self.ends[over_8_bytes] - 8, 8)
        )
        over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
        hashes[over_16_bytes] = self.xxh64(
            self.starts[over_16_bytes], self.ends[over_16_bytes], seed=0
        )
        return hashes

    def xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        """Return the XXH64 hash of each span of ``data``."""
        data = self.data.tobytes()
        digest = xxhash.xxh64_intdigest
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return np.array(
            [digest(data[start:end], seed) for start, end in spans], dtype=np.uint64
        )

    def cut_at(self, positions: np.ndarray) -> "Words":
        """Split words at the given byte positions, which must be ascending and each fall inside a word."""
        starts, ends = (
            np.sort(np.append(bounds, positions), kind="stable")
            for bounds in (self.starts, self.ends)
        )
        return Words(
            self.data,
            self.text_starts,
            starts,
            ends,
            np.searchsorted(starts, self.text_starts),
        )

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return as_strings(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if it is given."""
        words, offsets = self.strings(), self.offsets
        if mask is not None:
            words = words.filter(mask)
            offsets = sizes_to_offsets(mask)[offsets]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words),
            pa.scalar(" ", pa.large_string()),
        )

    def _load(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=1
        )
        return sliding_view[starts] & _LOW_BYTES[sizes]


def classify_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return ``table[data]`` for a lookup table of 256 one-byte entries, without upcasting the bytes to indices."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=table.dtype)


def window_hashes(word_hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position, ignoring text boundaries.

    Each longer n-gram hash is built by combining two shorter ones.
    """
    hashes = np.append(word_hashes, np.zeros(length - 1, dtype=np.uint64))
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * seed) + hashes[step:])
        current_length += step
    return hashes
