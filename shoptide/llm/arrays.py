"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_sequence(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_by_sequence(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` consecutive hashes into one n-gram hash."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, size):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
