"""Byte-level BPE encoding and decoding of a corpus using a tokenization automaton.

The tokenizer file is read and compiled once, and its tables (a few megabytes) are serialized with the tasks.
Each task encodes every distinct word once per chunk. No shuffle is required.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shoptide.llm.arrays import (
    lengths_to_offsets,
    positions_in_sequence,
    sum_by_sequence,
)
from shoptide.llm.automaton import TokenAutomaton, compile_merges
from shoptide.llm.pieces import find_piece_offsets
from shoptide.llm.texts import (
    Texts,
    iter_text_chunks,
    make_text_udf,
    configure_arrow_batch_size,
    to_utf8,
)

# Larger chunks benefit more from word deduplication, but a chunk needs about 40x its size in memory.
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE tokenizer. ``labels`` maps token ids to bytes and ends with an empty entry for unknown ids."""

    automaton: TokenAutomaton
    labels: pa.Array
    special_tokens: Mapping[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Compile a byte-level BPE file from the ``tokenizers`` library, ignoring truncation and padding settings."""
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        labels = [b""] * (max(*vocabulary.values(), *special_tokens.values()) + 2)
        for token_text, token_id in vocabulary.items():
            if token_text.encode() not in special_tokens:
                labels[token_id] = token_text.translate(byte_decoder).encode("latin-1")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = (
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        )
        automaton = compile_merges(labels, merges)
        for label, token_id in special_tokens.items():
            labels[token_id] = label
        return cls(automaton, pa.array(labels, pa.large_binary()), special_tokens)

    def encode(self, texts: Texts) -> pa.ListArray:
        tokens, starts, counts, text_offsets = self._encoded_pieces(texts)
        offsets = lengths_to_offsets(counts)
        ids = tokens.astype(np.int32)[
            np.repeat(starts, counts) + positions_in_sequence(offsets)
        ]
        return pa.ListArray.from_arrays(
            pa.array(offsets[text_offsets], pa.int32()), ids
        )

    def count(self, texts: Texts) -> pa.Array:
        _, _, counts, text_offsets = self._encoded_pieces(texts)
        return pa.array(sum_by_sequence(counts, text_offsets, np.int64))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text by concatenating their bytes. Invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self.labels) - 1
        tokens = ids.flatten().fill_null(unknown_id).to_numpy()
        labels = self.labels.take(
            np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        )
        label_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), labels
        )
        text_bytes = pc.binary_join(label_lists, self.labels[unknown_id]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes],
            pa.string(),
            np.asarray(ids.is_null()),
        )

    def _encoded_pieces(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a shared token array, each piece's start index and token count in it, and per-text piece offsets."""
        offsets = find_piece_offsets(texts, self.special_tokens)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        word_offsets = lengths_to_offsets(
            pc.binary_length(pieces.dictionary).to_numpy()
        )
        word_bytes = np.frombuffer(
            pieces.dictionary.buffers()[2], np.uint8, word_offsets[-1]
        )
        tokens, token_offsets = self.automaton.encode(word_bytes, word_offsets)
        starts = token_offsets[:-1]
        counts = np.diff(token_offsets)
        for label, token_id in self.special_tokens.items():
            if (word_idx := pieces.dictionary.index(label).as_py()) >= 0:
                tokens[starts[word_idx]], counts[word_idx] = token_id, 1
        word_idx = pieces.indices.to_numpy()
        return (
            tokens,
            starts[word_idx],
            counts[word_idx],
            np.searchsorted(offsets, texts.bounds),
        )


def encode_documents(
    documents_df: DataFrame, tokenizer: BytePairTokenizer, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, plus the round-tripped ``decoded`` text if ``decode_again``.

    Null text is treated as an empty string and produces no tokens. No special tokens are added, but any that
    appear literally in the text are mapped to their ids. Invalid UTF-8 is replaced with U+FFFD.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                columns = {
                    "doc_id": batch["doc_id"].slice(offset, len(texts)),
                    "token_ids": tokenizer.encode(texts),
                }
                if decode_again:
                    columns["decoded"] = tokenizer.decode(columns["token_ids"])
                yield pa.record_batch(columns)
                offset += len(texts)

    configure_arrow_batch_size(documents_df.sparkSession)
    output_schema = (
        f"{documents_df.select('doc_id').schema.toDDL()}, token_ids array<int>"
        + ", decoded string" * decode_again
    )
    return documents_df.select("doc_id", to_utf8("text").alias("text")).mapInArrow(
        encode_batches, output_schema
    )


def decode_tokens(
    tokenizer: BytePairTokenizer, token_ids: Column | str = "token_ids"
) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped; a null array returns null."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return decode(token_ids)


def token_count(tokenizer: BytePairTokenizer, text: Column | str = "text") -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    return make_text_udf(tokenizer.count, "bigint", _CHUNK_BYTES)(text)


def _build_byte_decoder() -> dict[int, int]:
    """Build a translation table from vocabulary characters to bytes. Unprintable bytes are stored as U+0100 onwards."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(unprintable, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("ByteLevel", False, True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space or word affixes"
        )
