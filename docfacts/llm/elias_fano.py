"""Elias-Fano encoding of a non-decreasing sequence, using about ``2 + log2(mean gap)`` bits per value."""

import struct

import numpy as np

# Header fields: value count, low bits per value, and size of the high-bit vector in bytes.
_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)

# Sampling interval of the select index, which stores the position of every Nth set bit.
_SAMPLE_EVERY = 256


class EliasFano:
    """A view of an encoded sequence stored in the first ``n_bytes`` of a buffer.

    The low bits of the values are packed contiguously. Value ``i`` also sets bit ``high part + i`` of
    a bit vector, so its high part is recovered by *select*: the position of the ``i``-th set bit.
    """

    def __init__(self, buffer: bytes | memoryview):
        self._size, self._low_bits, n_high_bytes = struct.unpack_from(_HEADER, buffer)
        sizes = (
            4 * _ceil_div(self._size, _SAMPLE_EVERY),
            _ceil_div(self._size * self._low_bits, 8),
            n_high_bytes,
        )
        body = np.frombuffer(buffer, np.uint8, sum(sizes), _HEADER_BYTES)
        samples, self._lows, self._highs = np.split(body, np.cumsum(sizes[:2]))
        self._samples = samples.view("<u4")
        self.n_bytes = _HEADER_BYTES + sum(sizes)

    def __len__(self) -> int:
        return self._size

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode up to a billion sorted, unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if not len(values):
            return struct.pack(_HEADER, 0, 0, 0)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        lows = np.empty((len(values), low_bits), np.uint8)
        for bit in range(low_bits):
            lows[:, bit] = values >> bit & 1
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(positions[-1] + 1, bool)
        highs[positions] = True
        parts = (
            positions[::_SAMPLE_EVERY].astype("<u4"),
            np.packbits(lows),
            np.packbits(highs),
        )
        return struct.pack(_HEADER, len(values), low_bits, len(parts[2])) + b"".join(
            part.tobytes() for part in parts
        )

    def select(self, start: int, end: int) -> np.ndarray:
        """Return the values at indices ``[start, end)``, clamped to the sequence length, decoding only nearby bits."""
        end = min(end, self._size)
        if start >= end:
            return np.zeros(0, np.uint64)
        start_sample, n_skipped = divmod(start, _SAMPLE_EVERY)
        end_sample = _ceil_div(end, _SAMPLE_EVERY)
        start_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        positions = (
            start_bit
            + np.flatnonzero(_bits(self._highs, start_bit, end_bit))[n_skipped:][
                : end - start
            ]
        )
        highs = (positions - np.arange(start, end)).astype(np.uint64)
        lows = _bits(self._lows, start * self._low_bits, end * self._low_bits).reshape(
            end - start, self._low_bits
        )
        return highs << self._low_bits | lows @ (
            1 << np.arange(self._low_bits, dtype=np.uint64)
        )


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : _ceil_div(stop, 8)])[start % 8 :][
        : stop - start
    ]


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)
