"""Document quality classifier based on supervised subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words and their character n-grams are hashed to learned embeddings. A document is represented by their weighted
average, which a softmax layer maps to the probabilities of low and high quality. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shoptide.llm.arrays import lengths_to_offsets, softmax, sum_by_sequence
from shoptide.llm.texts import (
    SPACE,
    VERBATIM_TABLE,
    Texts,
    Words,
    iter_text_chunks,
    make_text_udf,
)
from shoptide.llm.training import SampleLimit, sample_labelled_documents

MIN_QUALITY_SCORE = 0.7

_BUCKET_BITS = 18
_NGRAM_SIZES = range(3, 6)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Averaging loses text length and consecutive repeated words, so both get dedicated features after the hash buckets.
_REPEATED_WORD_FEATURE = 1 << _BUCKET_BITS
_LENGTH_FEATURE_OFFSET = _REPEATED_WORD_FEATURE + 1
_N_FEATURES = _LENGTH_FEATURE_OFFSET + 64

# Weight of each feature group in a document's average embedding.
_WORD_SHARE = 0.32
_GRAM_SHARE = 0.63 / len(_NGRAM_SIZES)
_LENGTH_SHARE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier, reduced for inference to each feature's contribution to the log-odds of high quality."""

    log_odds: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        logits = np.zeros((len(texts), 2))
        for weight, features, offsets in _extract_feature_groups(texts):
            logits[:, 1] += (
                weight
                * sum_by_sequence(self.log_odds.take(features), offsets)
                / np.maximum(np.diff(offsets), 1)
            )
        return softmax(logits)[:, 1]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    embedding_dim: int = 8,
    n_steps: int = 12_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train the model with stochastic gradient descent on a sample of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The sample is capped by ``sample_limit``, and other label values are ignored. If there are no labelled
    documents, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    texts, targets = sample_labelled_documents(documents, valid_labels, sample_limit)
    if not targets:
        return QualityModel(np.zeros(_N_FEATURES, np.float32))
    examples = [
        example
        for chunk in iter_text_chunks(texts)
        for example in _extract_weighted_features(chunk)
    ]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_N_FEATURES, embedding_dim), np.float32)
    output_weights = rng.standard_normal((embedding_dim, 2), np.float32)
    # Viewing each embedding as a single record makes whole-row reads and writes several times faster.
    embedding_records = embeddings.view(f"V{embeddings.strides[0]}")[:, 0]
    for step, example_idx in enumerate(rng.permutation(n_steps) % len(examples)):
        features, weights = examples[example_idx]
        feature_embeddings = embeddings.take(features, axis=0)
        hidden = weights @ feature_embeddings
        error = softmax(hidden @ output_weights)
        error[targets[example_idx]] -= 1
        error *= learning_rate * (1 - step / n_steps)
        feature_embeddings -= np.dot(weights[:, None], (output_weights @ error)[None])
        embedding_records.put(
            features, feature_embeddings.view(embedding_records.dtype)
        )
        output_weights -= np.outer(hidden, error)
    return QualityModel(embeddings @ (output_weights[:, 1] - output_weights[:, 0]))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null is scored as an empty string."""
    return make_text_udf(lambda texts: pa.array(model.scores(texts)), "double")(text)


def keep_high_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to the rows that score at least ``min_score``. A model trained without labels keeps every row."""
    return (
        documents.where(quality_score(model) >= min_score)
        if model.log_odds.any()
        else documents
    )


def _extract_feature_groups(
    texts: Texts,
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Yield each feature group's weight, its concatenated features for all texts, and the per-text offsets."""
    words = Words.of(texts, VERBATIM_TABLE)
    is_repeat = np.zeros(len(words.hashes) + 1, bool)
    is_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeat[words.bounds] = False
    buckets = (words.hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    yield _WORD_SHARE, np.where(
        is_repeat[:-1], _REPEATED_WORD_FEATURE, buckets
    ), words.bounds

    length_bins = (2 * np.log2(1 + np.diff(words.bounds))).astype(np.int64)
    yield _LENGTH_SHARE, _LENGTH_FEATURE_OFFSET + length_bins, np.arange(len(texts) + 1)

    # An n-gram may start or end with the space at a word boundary, but never has a space in the middle.
    padded = [f" {text.decode()} " for text in Texts(words.data, texts.bounds)]
    offsets = lengths_to_offsets([len(text) for text in padded])
    n_chars = offsets[-1]
    code_points = np.frombuffer(
        "".join([*padded, " " * _NGRAM_SIZES[-1]]).encode("utf-32-le"), "<u4"
    )
    hashes = (
        code_points[:n_chars] * _NGRAM_HASH_MULTIPLIER + code_points[1 : n_chars + 1]
    ) * _NGRAM_HASH_MULTIPLIER
    in_word = np.ones(n_chars, bool)
    for size in _NGRAM_SIZES:
        in_word &= code_points[size - 2 : n_chars + size - 2] != SPACE
        hashes += code_points[size - 1 : n_chars + size - 1]
        hashes *= _NGRAM_HASH_MULTIPLIER
        starts = np.flatnonzero(in_word)
        yield _GRAM_SHARE, hashes.take(starts) >> np.uint32(
            32 - _BUCKET_BITS
        ), np.searchsorted(starts, offsets)


def _extract_weighted_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features and their weights in its average embedding."""
    feature_groups = list(_extract_feature_groups(texts))
    for i in range(len(texts)):
        text_features = [
            (weight, features[offsets[i] : offsets[i + 1]])
            for weight, features, offsets in feature_groups
        ]
        weights = np.concatenate(
            [
                np.full(len(ids), weight / max(len(ids), 1))
                for weight, ids in text_features
            ]
        )
        unique_ids, inverse = np.unique(
            np.concatenate([ids for _, ids in text_features]), return_inverse=True
        )
        yield unique_ids.astype(np.int32), np.bincount(inverse, weights).astype(
            np.float32
        )
