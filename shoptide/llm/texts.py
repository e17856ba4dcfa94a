"""Helpers for processing text columns in Arrow UDFs: contiguous text buffers, chunking and word tokenization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from shoptide.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    positions_in_sequence,
    sum_by_sequence,
)

CHUNK_BYTES = 1 << 18
SPACE = ord(" ")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte translation tables that map word delimiters to spaces.
# Case folding lowercases A-Z and treats every non-alphanumeric ASCII character as a delimiter.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
# The verbatim table preserves case and punctuation; ASCII whitespace and control characters are delimiters.
VERBATIM_TABLE = bytes(max(byte, SPACE) for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: list[bytes]) -> "Texts":
        return cls(
            b"".join(values), lengths_to_offsets([len(value) for value in values])
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, translation: bytes = CASE_FOLD_TABLE) -> "Words":
        data = texts.data.translate(translation)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            starts,
            ends,
            _hash_spans(data, starts, ends),
            np.searchsorted(starts, texts.bounds),
        )

    def first_eight_bytes(self) -> np.ndarray:
        """Read a little-endian uint64 at the start of each word. It may include bytes past the end of the word."""
        return _read_uint64_at(self.data, self.starts)


def _read_uint64_at(data: bytes, positions: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))[positions]


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte blocks."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_idx = positions_in_sequence(offsets)
    blocks = _read_uint64_at(data, np.repeat(starts, block_counts) + (block_idx << 3))
    blocks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    blocks += (block_idx + 1).view(np.uint64) * ODD_MULTIPLIER
    return sum_by_sequence(mix64(blocks), offsets, np.uint64)


def iter_text_chunks(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Split a binary array without nulls into chunks of about ``chunk_bytes`` bytes, keeping each text intact.

    Memory use therefore depends on ``chunk_bytes`` or the longest text, regardless of Spark's batch size.
    """
    large_binary = values.cast(pa.large_binary())
    starts = np.frombuffer(
        large_binary.buffers()[1], np.int64, len(values), 8 * large_binary.offset
    )
    split_points = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(values)]):
        yield Texts.of(values[start:end].to_pylist())


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already has a size configured.

    Spark's default is 64 MiB, and an executor and its Python workers hold several off-heap copies of a batch.
    The setting must stay in place because Spark only reads it when an action runs.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def to_utf8(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as an empty string."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def make_text_udf(
    func: Callable[[Texts], pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per text, as an Arrow UDF. Nulls are passed as empty texts."""
    configure_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def process_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in iter_text_chunks(values, chunk_bytes)]
        )

    return lambda text: process_chunks(to_utf8(text))
