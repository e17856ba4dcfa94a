r"""Pre-tokenization for byte-level BPE: split texts into pieces that merges never cross.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
They are computed from character classes, vectorized over a whole chunk, which is many times faster than the regex.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.texts import SPACE, Texts

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_ASCII_CLASSES = bytes(
    (
        _LETTER
        if char.isalpha()
        else _NUMBER if char.isdigit() else _BLANK if char.isspace() else _OTHER
    )
    for char in (bytes([byte]) for byte in range(256))
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_piece_offsets(texts: Texts, special_tokens: Collection[bytes]) -> np.ndarray:
    """Return the pieces' start offsets in ``texts.data``, plus the final end offset. Each special token is one piece."""
    data = np.frombuffer(texts.data + bytes(2), np.uint8)
    char_classes = _classify_bytes(texts.data)
    special_spans = _find_token_spans(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data), bool)
    is_hard_boundary[texts.bounds] = is_hard_boundary[special_spans.ravel()] = True

    is_piece_start = is_hard_boundary.copy()
    class_changes = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
    is_piece_start[class_changes] = True

    # Split off the last whitespace character before a word. If it is a plain space, it becomes the word's prefix.
    word_starts = class_changes[
        (char_classes[class_changes - 1] == _BLANK) & ~is_hard_boundary[class_changes]
    ]
    whitespace_offsets = word_starts - 1
    for _ in range(2):
        whitespace_offsets -= data[whitespace_offsets] & 0xC0 == 0x80
    is_piece_start[whitespace_offsets] = True
    is_piece_start[word_starts] = data[whitespace_offsets] != SPACE

    apostrophe_offsets = np.flatnonzero(is_piece_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophe_offsets
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_hard_boundary[matches + offset]
            ]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True

    for start, end in special_spans.tolist():
        is_piece_start[start + 1 : end] = False
    return np.flatnonzero(is_piece_start)


def _classify_bytes(text: bytes) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    data = np.frombuffer(text, np.uint8)
    char_classes = np.frombuffer(bytearray(text.translate(_ASCII_CLASSES)), np.uint8)
    non_ascii_indices = np.flatnonzero(data > 127)
    non_ascii_bytes = data[non_ascii_indices]
    offsets = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes))
    characters = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(non_ascii_bytes)
    )
    masks = [
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    char_classes[non_ascii_indices] = np.repeat(
        np.select(masks, [_LETTER, _NUMBER, _BLANK], _OTHER), np.diff(offsets)
    )
    return char_classes


def _find_token_spans(texts: Texts, tokens: Collection[bytes]) -> np.ndarray:
    """Return the (start, end) offsets of each token occurrence in the texts, using leftmost-longest matching."""
    spans = []
    if present_tokens := sorted(
        (token for token in tokens if token in texts.data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
            spans += [
                match.span() for match in pattern.finditer(texts.data, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)
