"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its word k-grams. Adjacent windows usually share a fingerprint,
so each text has few of them, and identical windows always share one, so there are no false negatives.
Documents are joined to the benchmark on fingerprint, and each match is expanded into its windows, whose
words are then compared exactly.

Full texts are never shuffled: a fixed-size Bloom filter drops fingerprints that cannot be in the benchmark.
The benchmark itself can be any size, since it is only used in joins. The joins are salted to handle skew
when many documents quote the same passage or have identical text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shoptide.llm.arrays import hash_ngrams
from shoptide.llm.keys import content_key, document_join_condition
from shoptide.llm.texts import Texts, Words, make_text_udf
from shoptide.operators.hot_keys import HotKeys, skew_join
from shoptide.storage import materialize

_FILTER_BITS_PER_FINGERPRINT = 4096
_MOST_FILTER_CELLS = 1 << 22

# Each entry in ``marks`` holds a fingerprint and the passage covered by the adjacent, equal-width windows that share it.
_WINNOWED = "n_words bigint, marks array<struct<fingerprint: bigint, width: int, first: bigint, passage: string>>"
_MARK = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "first": pa.int64(),
        "passage": pa.string(),
    }
)


@dataclass(frozen=True)
class _FingerprintBloomFilter:
    """A blocked Bloom filter in which each fingerprint sets three bits of one 64-bit cell."""

    cells: np.ndarray
    shifts = (40, 46, 52)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        cells = self.cells[fingerprints & (len(self.cells) - 1)]
        return (
            np.bitwise_and.reduce(
                [cells >> (fingerprints >> shift & 63) for shift in self.shifts]
            )
            & 1
            == 1
        )


def compute_benchmark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    Word matching ignores ASCII case and punctuation. A window is ``window_words`` consecutive words of an item,
    or the entire item if it is shorter. A document word counts as a hit if it is part of a matching window.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (``start`` and
    exclusive ``end`` as zero-based word offsets), the sorted ``item_ids`` and ``contaminated``, which is true if
    the document has hits, at a rate of at least one per ``words_per_hit`` words.

    Null and empty texts have no words. Duplicate rows get identical results. Duplicate items count once, and
    items with a null id produce hits but are omitted from ``item_ids``.
    """
    return _compute_overlap(
        documents_df, benchmark_df, window_words, words_per_hit
    ).drop("key")


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated and return the rest unchanged."""
    overlap_df = _compute_overlap(
        documents_df, benchmark_df, window_words, words_per_hit
    )
    contaminated_df = materialize(
        overlap_df.where("contaminated").select("doc_id", "key"), "contaminated"
    )
    return documents_df.join(
        contaminated_df,
        document_join_condition(documents_df, contaminated_df),
        "left_anti",
    )


def _compute_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int,
    words_per_hit: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    winnow_items = make_text_udf(
        lambda texts: _fingerprint_items(texts, window_words), _WINNOWED
    )
    items_df = benchmark_df.select("item_id", winnow_items("text").alias("winnowed"))
    item_fingerprints_df = materialize(
        items_df.select("item_id", inline("winnowed.marks")), "benchmark-marks"
    )
    n_fingerprints, widths = item_fingerprints_df.agg(
        count("*"), collect_set("width")
    ).first()
    bloom_filter = _build_bloom_filter(item_fingerprints_df, n_fingerprints)

    winnow_documents = make_text_udf(
        lambda texts: _fingerprint_documents(texts, widths, bloom_filter), _WINNOWED
    )
    winnowed_df = documents_df.select(
        "doc_id",
        content_key("text").alias("key"),
        winnow_documents("text").alias("winnowed"),
    )
    winnowed_df = materialize(
        winnowed_df.select("doc_id", "key", "winnowed.*"), "document-marks"
    )
    doc_fingerprints_df = (
        winnowed_df.where(size("marks") > 0)
        .select("key", "marks")
        .distinct()
        .select("key", inline("marks"))
    )
    spans_df = _merge_matches_into_spans(
        _find_matching_windows(
            materialize(doc_fingerprints_df, "text-marks"), item_fingerprints_df
        )
    )

    n_hit = coalesce("n_hit", lit(0))
    return skew_join(
        winnowed_df.drop("marks"), materialize(spans_df, "shared-spans"), "key", "left"
    ).select(
        "doc_id",
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * words_per_hit >= col("n_words"))).alias("contaminated"),
    )


def _build_bloom_filter(
    fingerprints_df: DataFrame, n_fingerprints: int
) -> _FingerprintBloomFilter:
    """Build a Bloom filter capped at 32 MiB. An oversized benchmark only sends more false positives to the join."""
    n_cells = min(
        1 << (n_fingerprints * _FILTER_BITS_PER_FINGERPRINT // 64).bit_length(),
        _MOST_FILTER_CELLS,
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))"
        for shift in _FingerprintBloomFilter.shifts
    )
    cell_idx = col("fingerprint").bitwiseAND(n_cells - 1).alias("cell")
    nonzero_cells = (
        fingerprints_df.groupBy(cell_idx)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return _FingerprintBloomFilter(cells)


def _find_matching_windows(
    doc_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Return the document windows that match a benchmark window, with ``key``, ``item_id``, ``start`` and ``end``."""
    candidates_df = _expand_fingerprints_to_windows(
        skew_join(
            doc_fingerprints_df,
            item_fingerprints_df.select("fingerprint").distinct(),
            "fingerprint",
            "left_semi",
        ),
        "key",
    )
    item_windows_df = (
        _expand_fingerprints_to_windows(item_fingerprints_df, "item_id")
        .select("fingerprint", "words", "item_id")
        .distinct()
    )
    hot_keys = HotKeys.of(
        _expand_fingerprints_to_windows(doc_fingerprints_df, "key"),
        "fingerprint",
        "words",
    )
    return hot_keys.join(
        candidates_df, materialize(item_windows_df, "benchmark-windows")
    )


def _expand_fingerprints_to_windows(
    fingerprints_df: DataFrame, id_column: str
) -> DataFrame:
    """Explode each fingerprint's passage into one row per window: ``fingerprint``, ``words``, ``start`` and ``end``."""
    offset, width = col("offset"), col("width")
    return (
        fingerprints_df.withColumn("passage", split("passage", " +"))
        .withColumn("offset", explode(sequence(lit(0), size("passage") - width)))
        .withColumn("words", array_join(F.slice("passage", offset + 1, width), " "))
        .withColumn("start", col("first") + offset)
        .select(
            id_column,
            "fingerprint",
            "words",
            "start",
            (col("start") + width).alias("end"),
        )
    )


def _merge_matches_into_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` per text ``key``, with ``n_hit`` and ``item_ids``."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    spans_df = (
        matches_df.withColumn("opening", span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
    )
    return spans_df.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )


def _fingerprint_items(texts: Texts, window_words: int) -> pa.Array:
    words = Words.of(texts)
    item_widths = np.minimum(np.diff(words.bounds), window_words)
    widths = np.unique(item_widths[item_widths > 0]).tolist()
    records = (
        (text_idx, record)
        for width in widths
        for text_idx, record in _winnow(words, width)
        if item_widths[text_idx] == width
    )
    return _group_fingerprints_by_text(words, records)


def _fingerprint_documents(
    texts: Texts, widths: Sequence[int], bloom_filter: _FingerprintBloomFilter
) -> pa.Array:
    words = Words.of(texts)
    return _group_fingerprints_by_text(
        words,
        (entry for width in widths for entry in _winnow(words, width, bloom_filter)),
    )


def _group_fingerprints_by_text(
    words: Words, records: Iterator[tuple[int, tuple]]
) -> pa.Array:
    n_words = np.diff(words.bounds)
    records_by_text = [[] for _ in n_words]
    for text_idx, record in records:
        records_by_text[text_idx].append(record)
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(records_by_text, pa.list_(_MARK))],
        ["n_words", "marks"],
    )


def _winnow(
    words: Words, width: int, bloom_filter: _FingerprintBloomFilter | None = None
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint record) pairs for windows of ``width`` words, optionally Bloom-filtered."""
    n_windows = len(words.hashes) - width + 1
    if n_windows <= 0:
        return
    ngram_size = math.ceil(0.6 * width)
    ngram_hashes = hash_ngrams(words.hashes, ngram_size).view(np.int64)
    min_hashes = ngram_hashes[:n_windows].copy()
    for offset in range(1, width - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + n_windows], out=min_hashes
        )

    # A run of windows ends where the fingerprint changes, and where windows start or stop crossing a text boundary.
    is_boundary = np.ones(n_windows + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[
        np.concatenate([words.bounds, words.bounds - width + 1]).clip(0, n_windows)
    ] = True
    run_offsets = np.flatnonzero(is_boundary)
    first_words = run_offsets[:-1]
    last_words = run_offsets[1:] + width - 2
    if bloom_filter is not None:
        is_candidate = bloom_filter.may_hold(min_hashes[first_words])
        first_words = first_words[is_candidate]
        last_words = last_words[is_candidate]
    text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    for text_idx, first, last in zip(
        text_indices.tolist(), first_words.tolist(), last_words.tolist(), strict=True
    ):
        if last < words.bounds[text_idx + 1]:
            passage = words.data[words.starts[first] : words.ends[last]]
            yield text_idx, (
                min_hashes[first],
                width,
                first - words.bounds[text_idx],
                passage,
            )
