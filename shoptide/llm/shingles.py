"""Near-duplicate detection primitives: shingling, MinHash signatures and edit distance checks."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from shoptide.llm.arrays import ODD_MULTIPLIER, hash_ngrams, mix64
from shoptide.llm.texts import Texts, Words

_HASH_BATCH_SIZE = 1 << 22
_FEWEST_PARITY_BITS = 1 << 6
_MOST_PARITY_BITS = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over shingles of ``shingle_words`` words.

    Each hash table selects the ``samples`` occurrence-labelled shingles with the smallest hashes, in text
    order. Two texts collide in a table only if they share those shingles in the same order. With the
    defaults, texts with edit similarity 0.8 collide in at least one table with probability 0.999 or higher.
    """

    shingle_words: int = 5
    samples: int = 3
    tables: int = 32
    seed: int = 0

    def shingles(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's shingle hashes. A non-empty text shorter than ``shingle_words`` yields one shingle."""
        words = Words.of(texts)
        shingle_size = self.shingle_words
        ngrams = hash_ngrams(words.hashes, shingle_size)
        sequences = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                sequences.append(ngrams[start : end - shingle_size + 1])
            else:
                sequences.append(
                    hash_ngrams(words.hashes[start:end], max(end - start, 1))
                )
        return sequences

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash of the sampled shingles per table, or an empty array if the text has no words."""
        table_hashes = self._salts[: self.tables if len(shingles) else 0]
        for sample in shingles[self._lowest(label_shingle_occurrences(shingles))].T:
            table_hashes = (table_hashes + sample) * ODD_MULTIPLIER
        return table_hashes.view(np.int64)

    @cached_property
    def _salts(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            1 << 63, size=self.tables, dtype=np.uint64
        )

    def _lowest(self, labelled_shingles: np.ndarray) -> np.ndarray:
        """Return, for each table, the sorted positions of the shingles with the smallest hashes."""
        multipliers = self._salts.astype(np.uint32) | np.uint32(1)
        positions = np.empty(
            (self.tables, min(self.samples, len(labelled_shingles))), np.int64
        )
        step = _HASH_BATCH_SIZE // (len(labelled_shingles) + 1) + 1
        for start in range(0, self.tables, step):
            hashes = multipliers[start : start + step, None] * labelled_shingles.astype(
                np.uint32
            )
            table_indices = np.arange(len(hashes))
            for sample in range(positions.shape[1]):
                positions[start : start + step, sample] = min_positions = hashes.argmin(
                    axis=1
                )
                hashes[table_indices, min_positions] = 0xFFFFFFFF
        positions.sort()
        return positions


def label_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return np.where(occurrence == 0, shingles, mix64(shingles + occurrence))


def max_edit_distance(longer_length: int | np.ndarray, threshold: float) -> np.ndarray:
    """Return the largest edit distance that still meets the edit similarity ``threshold``."""
    return np.floor(longer_length * (1 - threshold) + 1e-6).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity, ``1 - edit distance / longer length``, is at least ``threshold``."""
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    max_distance = int(max_edit_distance(len(longer), threshold))
    if len(longer) - len(shorter) > max_distance:
        return False
    # The common prefix and suffix need no alignment. Each pass strips the prefix and reverses the sequences.
    for _ in range(2):
        prefix_length = np.argmin(np.append(longer[: len(shorter)] == shorter, False))
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return len(longer) <= max_distance or _is_within_edit_distance(
        longer.tolist(), shorter.tolist(), max_distance
    )


def _is_within_edit_distance(
    rows: list[int], columns: list[int], max_distance: int
) -> bool:
    """Check the edit distance with banded bit-vector alignment (Hyyrö, 2003). ``rows`` is the longer sequence.

    The band has one bit for each diagonal reachable by an alignment within ``max_distance``. The distance
    is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    distance = len(rows) - len(columns)
    slack = (max_distance - distance) // 2
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (distance + slack)
    vert_neg = (1 << slack) - 1
    vert_pos = band_mask ^ vert_neg
    # Map each symbol to its matching rows in the band: a base row and a bitmask relative to that row.
    match_masks: dict[int, tuple[int, int]] = {}
    next_row = 0
    for top, symbol in enumerate(columns, -slack):
        while next_row < top + width and next_row < len(rows):
            base, bits = match_masks.get(rows[next_row], (next_row, 0))
            if base < top:
                base, bits = top, bits >> (top - base)
            match_masks[rows[next_row]] = (
                (base, bits | 1 << (next_row - base)) if bits else (next_row, 1)
            )
            next_row += 1
        base, bits = match_masks.get(symbol, (top, 0))
        matches = bits << (base - top) if base >= top else bits >> (top - base)

        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
        vert_neg = diag_shifted & horiz_pos
    return True


def build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each occurrence-labelled shingle toggles one bit.

    The size is a power of two, with at least four bits per shingle up to the size cap. The Hamming distance
    between two bitmaps is a lower bound on the number of differing shingles, which in turn gives a lower bound
    on edit distance. To compare bitmaps of different sizes, shrink the larger with ``fold_parity_bitmap``.
    """
    n_bits = min(
        max(1 << (4 * len(shingles)).bit_length(), _FEWEST_PARITY_BITS),
        _MOST_PARITY_BITS,
    )
    flips = np.bincount(
        label_shingle_occurrences(shingles).view(np.int64) & (n_bits - 1),
        minlength=n_bits,
    )
    return np.packbits(flips & 1).tobytes()


def fold_parity_bitmap(bitmap: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a parity bitmap down to ``n_bytes`` bytes and return it as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8)
    )
