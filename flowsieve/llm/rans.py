"""Static range asymmetric numeral system (rANS) codec for token ids (Duda, 2013), interleaved as in Giesen (2014).

Id ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state. All lanes advance in lockstep and
share one stream of 32-bit words. Decoding a block requires only the frequency table. Block layout (little-endian):

    header       "FSR1", the table's CRC-32, the number of ids, the number of lanes
    checkpoints  one per 512 steps: the stream offset, the CRC-32 of those steps' ids, the lane states
    stream       the words, in decoding order
    trailer      the CRC-32 of all preceding bytes

Decoding can start at any checkpoint, so segments support parallel reads and random access.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from flowsieve.llm.arrays import sizes_to_offsets
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

STEPS_PER_SEGMENT = 512

_MAGIC = b"FSR1"
_HEADER = "<4sIQQ"
_STEPS_PER_BLOCK = 2 * STEPS_PER_SEGMENT
_STATE_LOWER_BOUND = 1 << 31


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))


@dataclass(frozen=True)
class FrequencyTable:
    """Token id frequencies, normalized to sum to a power of two. An id with zero frequency cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot to each observed id and distribute the remaining slots in proportion to the counts."""
        counts = counts if counts.any() else np.ones(1)
        n_symbols = int(np.count_nonzero(counts))
        n_slots = 1 << max(16, n_symbols.bit_length() + 5)
        frequencies = (counts / counts.sum() * (n_slots - n_symbols)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = max(1, -(-len(ids) // _STEPS_PER_BLOCK))
        states = np.full(lanes, _STATE_LOWER_BOUND, dtype=np.uint64)
        steps = -(-len(ids) // lanes)
        checkpoints = np.zeros(
            -(-steps // STEPS_PER_SEGMENT), dtype=_checkpoint_dtype(lanes)
        )
        stream = []
        for step in reversed(range(steps)):
            symbols = ids[step * lanes : (step + 1) * lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self.frequencies.take(symbols)
            if not frequency.all():
                raise ValueError("an id is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >> 63 - self._bits >= frequency)
            stream.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._starts.take(symbols)
            if step % STEPS_PER_SEGMENT == 0:
                segment = ids[step * lanes : (step + STEPS_PER_SEGMENT) * lanes]
                checkpoints[step // STEPS_PER_SEGMENT] = (
                    0,
                    ids_checksum(segment),
                    states,
                )
        stream.reverse()
        checkpoints["place"] = sizes_to_offsets([len(words) for words in stream])[
            :steps:STEPS_PER_SEGMENT
        ]
        body = b"".join(
            [
                struct.pack(_HEADER, _MAGIC, self._checksum, len(ids), lanes),
                checkpoints.tobytes(),
                *stream,
            ]
        )
        return body + struct.pack("<I", zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return ``ids[start:stop]``, decoding only the segments needed. Raises ``ValueError`` on a corrupt block."""
        body = memoryview(block)[:-4]
        if block[:4] != _MAGIC or block[-4:] != struct.pack("<I", zlib.crc32(body)):
            raise ValueError("a token block is damaged")
        _, table_checksum, count, lanes = struct.unpack_from(_HEADER, body)
        if table_checksum != self._checksum:
            raise ValueError("a token block was written with another frequency table")
        segment_size = lanes * STEPS_PER_SEGMENT
        payload = body[struct.calcsize(_HEADER) :]
        checkpoints = np.frombuffer(
            payload, _checkpoint_dtype(lanes), -(-count // segment_size)
        )
        stream = np.frombuffer(payload[checkpoints.nbytes :], "<u4")

        ids = np.empty(count, dtype=np.int32)
        for offset in range(
            start - start % segment_size,
            count if stop is None else min(stop, count),
            segment_size,
        ):
            self._decode_segment(
                checkpoints[offset // segment_size],
                stream,
                ids[offset : offset + segment_size],
            )
        return ids[start:stop]

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, ids: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        stream_offset = int(checkpoint["place"])
        for offset in range(0, len(ids), len(states)):
            state = states[: len(ids) - offset]
            slots = state & (1 << self._bits) - 1
            ids[offset : offset + len(state)] = symbols = self._symbols.take(
                slots.view(np.int64)
            )
            state[:] = (
                self.frequencies.take(symbols) * (state >> self._bits)
                + slots
                - self._starts.take(symbols)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream[stream_offset : stream_offset + len(renorm_lanes)]
            )
            stream_offset += len(renorm_lanes)
        if ids_checksum(ids) != checkpoint["checksum"]:
            raise ValueError(
                "a token block does not decode to the ids that were written"
            )

    @cached_property
    def _bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbols(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.int32),
            self.frequencies.astype(np.int64),
        )

    @cached_property
    def _checksum(self) -> int:
        return ids_checksum(self.frequencies)


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )
