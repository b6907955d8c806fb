"""Static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014), in NumPy.

The token ID at index ``i`` of a block is assigned to lane ``i % lanes``. Each lane has a 64-bit state. The lanes
advance in lockstep and share one stream of 32-bit words. A checkpoint stores the lane states and the stream
position, so decoding can start from any checkpoint. Block layout (little-endian):

    uint32 ID count, uint32 lanes
    for each segment of STEPS_PER_SEGMENT * lanes IDs: uint32 stream position, uint32 CRC-32, uint64 states[lanes]
    uint32 stream[]

The CRC-32 is computed over the segment's IDs as uint32, so it also detects decoding with the wrong frequency table.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS_PER_SEGMENT = 512
MAX_LANES = 1024

_HEADER_FORMAT = "<II"
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded to its original token IDs."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, giving every observed ID a nonzero frequency."""
    total = 1 << max(16, len(counts).bit_length() + 4)
    observed = counts > 0
    frequencies = (
        np.floor(counts / max(counts.sum(), 1) * (total - observed.sum())).astype(
            np.int64
        )
        + observed
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies.astype(np.uint32)


class RansCoder:
    """Encodes and decodes blocks using a frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._id_at = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )
        self._precision = np.uint64(len(self._id_at).bit_length() - 1)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token IDs as a block, processing them in reverse so they decode in their original order."""
        lanes = min(MAX_LANES, len(ids) // STEPS_PER_SEGMENT + 1)
        segment_size = lanes * STEPS_PER_SEGMENT
        checkpoints = np.zeros(
            -(-len(ids) // segment_size), _build_checkpoint_dtype(lanes)
        )
        states = np.full(lanes, _STATE_LOWER_BOUND)
        stream, num_words = [], 0
        for start in reversed(range(0, len(ids), lanes)):
            stream.append(
                self._push(states, ids[start : start + lanes].astype(np.intp))
            )
            num_words += len(stream[-1])
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    num_words,
                    checksum(ids[start : start + segment_size]),
                    states,
                )
        checkpoints["position"] = num_words - checkpoints["position"]
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, len(ids), lanes),
                checkpoints.tobytes(),
                *reversed(stream),
            ]
        )

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, decoding and verifying only their segments."""
        try:
            count, lanes = struct.unpack_from(_HEADER_FORMAT, block)
            segment_size = lanes * STEPS_PER_SEGMENT
            offset = struct.calcsize(_HEADER_FORMAT)
            checkpoints = np.frombuffer(
                block, _build_checkpoint_dtype(lanes), -(-count // segment_size), offset
            )
            stream = np.frombuffer(block, "<u4", offset=offset + checkpoints.nbytes)
        except (struct.error, ValueError, ZeroDivisionError) as error:
            raise CorruptBlockError(
                "the block's header does not fit its length"
            ) from error

        stop = count if stop is None else min(stop, count)
        aligned_start = start - start % segment_size
        segments = [
            self._decode_segment(
                checkpoints[pos // segment_size], stream, min(segment_size, count - pos)
            )
            for pos in range(aligned_start, stop, segment_size)
        ]
        return np.concatenate([np.empty(0, np.uint32), *segments])[
            start - aligned_start : max(stop - aligned_start, 0)
        ]

    def _push(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode one ID per lane, updating ``states`` in place, and return the words emitted by renormalization."""
        frequencies = self._frequencies.take(ids)
        states = states[: len(ids)]
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        overflow_lanes = np.flatnonzero(
            states >> (np.uint64(64) - self._precision) >= frequencies
        )
        overflow_states = states.take(overflow_lanes)
        states[overflow_lanes] = overflow_states >> _WORD_BITS
        quotient, remainder = np.divmod(states, frequencies)
        states[:] = (quotient << self._precision) + remainder + self._starts.take(ids)
        return overflow_states.astype("<u4")

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, count: int
    ) -> np.ndarray:
        ids = np.empty(count, np.uint32)
        states = checkpoint["states"]
        position = int(checkpoint["position"])
        mask = np.uint64(len(self._id_at) - 1)
        for start in range(0, count, len(states)):
            states = states[: count - start]
            slots = states & mask
            ids[start : start + len(states)] = decoded = self._id_at.take(
                slots.view(np.int64)
            ).astype(np.intp)
            states = (
                self._frequencies.take(decoded) * (states >> self._precision)
                + slots
                - self._starts.take(decoded)
            )
            refill_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if position + len(refill_lanes) > len(stream):
                raise CorruptBlockError("the block's stream ends too early")
            states[refill_lanes] = (
                states.take(refill_lanes) << _WORD_BITS
                | stream[position : position + len(refill_lanes)]
            )
            position += len(refill_lanes)
        if checksum(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("a segment's checksum does not match")
        return ids


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _build_checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lanes,))]
    )
