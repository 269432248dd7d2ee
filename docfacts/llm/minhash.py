"""Word shingling, MinHash signatures and bitmap filters for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import xxhash


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    With 32 bands of 6 bins, the false negative rate (a pair shares no bucket) is about 6 in 100,000
    at exactly 80 percent similarity, and 3 in 10 million at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_bins: int = 6
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of all distinct shingles, after lowercasing ASCII letters.

        Words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words produces one
        shingle, and text with no words produces none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.full(len(word_hashes) - width + 1, self.seed, np.uint64)
        for offset in range(width):
            hashes = _mix(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def probe_orders(self) -> np.ndarray:
        """Return each bin's densification probe order: a permutation of all bins, starting with itself."""
        n_bins = self.n_bands * self.band_bins
        ranks = _mix(np.arange(n_bins**2, dtype=np.uint64) + self.seed + 1).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(ranks, 0)
        return ranks.argsort(axis=1)

    def signature(self, shingles: np.ndarray, probe_orders: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set.

        Uses one-permutation hashing with optimal densification (Shrivastava, 2017). The hash range is
        split into bins that each keep their minimum hash. An empty bin copies the value of the first
        non-empty bin in its random probe order.
        """
        n_bins = len(probe_orders)
        bounds = np.searchsorted(
            (shingles >> 32) * n_bins >> 32, np.arange(n_bins + 1, dtype=np.uint64)
        )
        is_filled = bounds[1:] > bounds[:-1]
        min_idx = bounds[:-1]
        empty_bins = np.flatnonzero(~is_filled)
        min_idx[empty_bins] = min_idx[
            probe_orders[empty_bins, is_filled[probe_orders[empty_bins]].argmax(axis=1)]
        ]
        return shingles[min_idx]

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, derived from the band's position and values."""
        positional_hashes = _mix(signature + np.arange(len(signature), dtype=np.uint64))
        return (
            positional_hashes.reshape(self.n_bands, self.band_bins)
            .sum(axis=1)
            .view(np.int64)
        )

    def are_alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
        return 100 * n_shared >= self.percent * (len(a) + len(b) - n_shared)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle toggles one bit.

    The size is a power of two, with four to eight bits per shingle and a minimum of 64 bits.
    """
    n_bits = max(64, 1 << (4 * len(shingles)).bit_length())
    flip_counts = np.bincount((shingles & n_bits - 1).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


class Outline:
    """A shingle set's size and parity bitmap, which give an upper bound on Jaccard similarity.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference
    (Sandes et al., "Bitmap Filter", 2020), so ``may_be_like`` has no false negatives.
    """

    def __init__(self, size: int, bitmap: bytes):
        self.size = size
        self.n_bits = 8 * len(bitmap)
        self.bits = int.from_bytes(bitmap)

    def may_be_like(self, other: "Outline", percent: int) -> bool:
        small, large = (self, other) if self.size <= other.size else (other, self)
        if 100 * small.size < percent * large.size:
            return False
        bits, n_bits = large.bits, large.n_bits
        while n_bits > small.n_bits:
            n_bits //= 2
            bits = (bits >> n_bits) ^ (bits & (1 << n_bits) - 1)
        return (100 + percent) * (bits ^ small.bits).bit_count() <= (100 - percent) * (
            self.size + other.size
        )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
