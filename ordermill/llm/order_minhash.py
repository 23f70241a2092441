"""Order MinHash (Marçais et al., 2019) over word shingles, with banded alignment to verify candidate pairs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import to_python_list
from ordermill.llm.units import split_words

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_STRIP = 1 << 22
_MIN_BAND_WIDTH = 16


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, in text order, and the shingle count per text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Hash every window of ``width`` lowercased words. A shorter or empty text yields one shingle."""
        words = split_words(texts)
        vocab_bytes = to_python_list(
            pc.utf8_lower(words.vocabulary).cast(pa.large_binary())
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owner] = word_hashes[
            words.codes
        ]
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * _GOLDEN_RATIO
                + padded[offset : offset + len(rolling_hashes)]
            )

        counts = np.maximum(words.counts - width + 1, 1)
        index_shifts = (
            words.starts + width * np.arange(len(texts)) - (np.cumsum(counts) - counts)
        )
        return cls(
            _splitmix64(
                rolling_hashes[
                    np.arange(counts.sum()) + np.repeat(index_shifts, counts)
                ]
            ),
            counts,
        )

    def sequences(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.counts)[:-1])

    def labelled(self) -> np.ndarray:
        """Hash each shingle with its occurrence index, so that repeats within a text get distinct hashes."""
        keys = self.hashes + np.repeat(
            np.arange(len(self.counts), dtype=np.uint64), self.counts
        )
        order = np.argsort(keys)
        equals_next = np.diff(keys[order]) == 0
        repeated = np.sort(order[np.r_[False, equals_next] | np.r_[equals_next, False]])
        repeated = repeated[np.argsort(keys[repeated], kind="stable")]
        occurrence = np.zeros(len(keys), np.uint64)
        occurrence[repeated] = np.arange(len(repeated)) - np.searchsorted(
            keys[repeated], keys[repeated]
        )
        return _splitmix64(self.hashes + occurrence)

    def sketches(self, n_sketches: int, n_minima: int) -> np.ndarray:
        """Return one row of ``n_sketches`` values per text.

        Each value hashes the ``n_minima`` lowest-ranked shingles under one permutation, in text order.
        """
        shingle_keys = self.labelled()
        starts = np.cumsum(self.counts) - self.counts
        positions = np.arange(len(shingle_keys), dtype=np.uint64)
        multipliers = _splitmix64(
            np.arange(1, n_sketches + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_positions = np.empty((n_minima, len(starts), n_sketches), np.int64)
        for sketch_idx, multiplier in enumerate(multipliers):
            # Pack the position into the low 32 bits so that the minimum also gives the argmin.
            packed_ranks = (shingle_keys * multiplier & ~_LOW_32_BITS_MASK) | positions
            for argmins in min_positions:
                argmins[:, sketch_idx] = (
                    np.minimum.reduceat(packed_ranks, starts) & _LOW_32_BITS_MASK
                )
                packed_ranks[argmins[:, sketch_idx]] |= ~_LOW_32_BITS_MASK
        signatures = multipliers
        for argmins in np.sort(min_positions, axis=0):
            signatures = _splitmix64(signatures + self.hashes[argmins])
        return signatures


def within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    shorter, longer = sorted((first, second), key=len)
    sorted_shorter = np.sort(shorter)
    n_unmatched = np.count_nonzero(
        sorted_shorter.take(np.searchsorted(sorted_shorter, longer), mode="clip")
        != longer
    )
    lower_bound = max(int(n_unmatched), len(longer) - len(shorter))
    if lower_bound > max_distance:
        return False
    bands = sorted({min(2 * lower_bound + _MIN_BAND_WIDTH, max_distance), max_distance})
    return any(_within_banded_edit_distance(longer, shorter, band) for band in bands)


def _within_banded_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, max_distance: int
) -> bool:
    """Check the edit distance with the banded bit-parallel algorithm of Hyyrö (2003).

    Only diagonals reachable within ``max_distance`` edits are computed. Bit ``t`` represents diagonal
    ``t - slack``. The distance is tracked along the diagonal that ends in the last cell. It is non-decreasing
    there, so the search can exit as soon as it exceeds ``max_distance``.
    """
    distance = len(longer) - len(shorter)
    slack = (max_distance - distance) // 2
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (slack + distance)
    vert_neg = (1 << slack) - 1
    vert_pos = band_mask ^ vert_neg
    windows = sliding_window_view(
        np.pad(longer, slack, constant_values=np.iinfo(longer.dtype).max), width
    )
    strip_size = max(_CELLS_PER_STRIP // width, 1)
    for start in range(0, len(shorter), strip_size):
        is_match = (
            windows[start : start + strip_size]
            == shorter[start : start + strip_size, None]
        )
        packed = np.packbits(is_match, axis=1, bitorder="little")
        for column in packed.view(f"V{packed.shape[1]}").ravel().tolist():
            matches = int.from_bytes(column, "little")
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            ) & band_mask
            if not diag_zero & final_diagonal:
                distance += 1
                if distance > max_distance:
                    return False
            horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
            diag_shifted = diag_zero >> 1
            vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
            vert_neg = diag_shifted & horiz_pos
    return True


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a permutation of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
