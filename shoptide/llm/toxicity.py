"""Toxicity scoring with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Each link is a sparse logistic regression for one category. Its inputs are a text's unigrams, bigrams and word
prefixes, plus the probabilities from earlier links. It is trained on their out-of-fold predictions, so those
inputs are as noisy in training as at inference. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from shoptide.llm.arrays import hash_ngrams, mix64, sequence_indices
from shoptide.llm.texts import Texts, Words, iter_text_chunks, make_text_udf
from shoptide.llm.training import SampleLimit, sample_labelled_documents

# English keywords that assign toxicity categories to flagged texts, for corpora without per-category labels.
SEED_WORDS = {
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "crap",
        "damn",
        "fuck",
        "fucking",
        "shit",
    ),
    "threat": (
        "beat",
        "destroy",
        "die",
        "hurt",
        "kill",
        "murder",
        "punch",
        "shoot",
        "stab",
        "strangle",
    ),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "ignorant",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "useless",
        "vermin",
        "worthless",
    ),
}

_BEGINNING_BYTES = (4, 6, 8)
_SIEVE_SIZE = 1 << 20

# A candidate feature must occur in enough positive texts and have a high enough odds ratio.
_MIN_POSITIVES, _MIN_ODDS_RATIO = 2, 4.0
_SELECTION_STEPS = 24
_FEATURES_PER_STEP = 6
_MIN_GAIN = 6.0
_PENALTY = 0.05


@dataclass(frozen=True)
class _Counts:
    """A sparse document-term matrix of log1p counts in COO format, plus each text's log1p word count."""

    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray
    log_words: np.ndarray

    @classmethod
    def of(cls, chunks: Iterator[Texts], vocabulary: np.ndarray) -> "_Counts":
        """Count the features whose hashes are in the sorted ``vocabulary``."""
        prefilter = np.zeros(_SIEVE_SIZE, bool)
        width = len(vocabulary) + 1
        prefilter[vocabulary & (_SIEVE_SIZE - 1)] = True
        chunk_arrays, n_texts = [], 0
        for texts in chunks:
            words, cells = Words.of(texts), []
            for hashes, text_idx in _extract_feature_groups(words):
                hits = np.flatnonzero(prefilter.take(hashes & (_SIEVE_SIZE - 1)))
                feature_idx = np.searchsorted(vocabulary, hashes[hits])
                cells.append(
                    (text_idx[hits] * width + feature_idx)[
                        vocabulary.take(feature_idx, mode="clip") == hashes[hits]
                    ]
                )
            unique_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            text_idx, feature_idx = (
                indices.astype(np.int32) for indices in np.divmod(unique_cells, width)
            )
            chunk_arrays.append(
                (
                    text_idx + n_texts,
                    feature_idx,
                    np.log1p(counts, dtype="f4"),
                    np.log1p(np.diff(words.bounds)),
                )
            )
            n_texts += len(texts)
        return cls(*map(np.concatenate, zip(*chunk_arrays, strict=True)))

    def where(self, mask: np.ndarray) -> "_Counts":
        return replace(
            self,
            texts=self.texts[mask],
            features=self.features[mask],
            values=self.values[mask],
        )

    def design(self, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Build the design matrix: intercept, log word count, earlier links' probabilities and sorted ``features``."""
        selected = self.where(np.isin(self.features, features, kind="table"))
        dense = np.zeros((len(self.log_words), len(features)))
        dense[selected.texts, np.searchsorted(features, selected.features)] = (
            selected.values
        )
        return np.column_stack([np.ones(len(dense)), self.log_words, earlier, dense])


@dataclass(frozen=True)
class ChainLink:
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, counts: _Counts, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(counts.design(self.features, earlier) @ self.weights)


@dataclass(frozen=True)
class ToxicityClassifierChain:
    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[ChainLink, ...]

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        counts = _Counts.of([texts], self.vocabulary)
        probs = np.empty((len(texts), 0))
        for link in self.links:
            probs = np.column_stack([probs, link.probabilities(counts, probs)])
        return probs


def train_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    limit: SampleLimit = SampleLimit(),
    folds: int = 4,
) -> ToxicityClassifierChain:
    """Fit a chain on a sample of ``labels``, which has ``doc_id`` and a 0/1 column for each of the ``categories``.

    The chain starts with the ``seed_words`` categories that have no label column. These are weakly labelled: a
    text is positive if it has any positive label and contains one of the seed words. The ``categories`` follow
    in order. The sample is capped by ``limit`` and balanced across label combinations. Rows with a null label
    are dropped. A category with no positive examples is never predicted.
    """
    label_arrays = labels.dropna(subset=list(categories)).select(
        "doc_id", array(*categories).cast("array<boolean>")
    )
    texts, sample_labels = sample_labelled_documents(
        documents, label_arrays.toDF("doc_id", "label"), limit, balanced=True
    )
    label_matrix = np.array(sample_labels, bool).reshape(len(texts), len(categories))
    is_flagged = label_matrix.any(axis=1)
    seed_categories = {
        name: words for name, words in seed_words.items() if name not in categories
    }
    targets = np.column_stack(
        [np.zeros((len(texts), len(seed_categories)), bool), label_matrix]
    )
    targets[is_flagged, : len(seed_categories)] = _match_word_lists(
        texts.filter(is_flagged), list(seed_categories.values())
    )

    vocabulary = _find_frequent_features(texts.filter(is_flagged))
    counts = _Counts.of(iter_text_chunks(texts), vocabulary)
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold predictions.
    fold_ids = texts.dictionary_encode().indices.to_numpy() % folds
    links, out_of_fold = [], np.zeros(targets.shape)
    for link_idx, target in enumerate(targets.T):
        earlier = out_of_fold[:, :link_idx]
        links.append(_fit_link(counts, earlier, target, np.ones(len(target), bool)))
        for fold in range(folds if link_idx + 1 < targets.shape[1] else 0):
            fold_model = _fit_link(counts, earlier, target, fold_ids != fold)
            out_of_fold[fold_ids == fold, link_idx] = fold_model.probabilities(
                counts, earlier
            )[fold_ids == fold]

    used_features = np.unique(np.concatenate([link.features for link in links]))
    links = [
        replace(link, features=np.searchsorted(used_features, link.features))
        for link in links
    ]
    return ToxicityClassifierChain(
        (*seed_categories, *categories), vocabulary[used_features], tuple(links)
    )


def predict_toxicity(
    chain: ToxicityClassifierChain, text: Column | str = "text"
) -> Column:
    """Return a struct of per-category probabilities for the whole text. Null is scored as an empty string."""

    def score_chunk(texts: Texts) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.probabilities(texts).T), chain.categories
        )

    return make_text_udf(
        score_chunk, ", ".join(f"`{name}` double" for name in chain.categories)
    )(text)


def _extract_feature_groups(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, text indices) for unigrams, bigrams and each prefix length."""
    text_idx = sequence_indices(words.bounds)
    yield words.hashes.view(np.int64), text_idx
    same_text = text_idx[1:] == text_idx[:-1]
    yield hash_ngrams(words.hashes, 2).view(np.int64)[same_text], text_idx[1:][
        same_text
    ]
    prefixes = words.first_eight_bytes()
    lengths = words.ends - words.starts
    for prefix_length in _BEGINNING_BYTES:
        eligible = np.flatnonzero(lengths >= prefix_length)
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        text_idx = text_idx[eligible]
        yield mix64(prefixes << np.uint64(64 - 8 * prefix_length)).view(
            np.int64
        ), text_idx


def _find_frequent_features(texts: pa.Array) -> np.ndarray:
    """Return the sorted hashes of candidate features: those in at least ``_MIN_POSITIVES`` of the positive texts."""
    hashes_per_text = [np.empty(0, np.int64)]
    for text in texts.to_pylist():
        feature_groups = _extract_feature_groups(Words.of(Texts.of([text])))
        hashes_per_text.append(
            _find_frequent_values(
                np.concatenate([hashes for hashes, _ in feature_groups]), 1
            )
        )
    return _find_frequent_values(np.concatenate(hashes_per_text), _MIN_POSITIVES)


def _find_frequent_values(values: np.ndarray, times: int) -> np.ndarray:
    """Return the sorted distinct values with at least ``times`` occurrences. Sorts ``values`` in place."""
    values.sort()
    shifted = values[times - 1 :]
    frequent = shifted[shifted == values[: len(shifted)]]
    return np.delete(frequent, np.flatnonzero(frequent[1:] == frequent[:-1]))


def _match_word_lists(
    texts: pa.Array, word_lists: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return a boolean matrix indicating whether each text contains any word from each list."""
    seeds = Words.of(Texts.of([" ".join(words).encode() for words in word_lists]))
    matches = np.zeros((len(texts), len(word_lists)), bool)
    offset = 0
    for chunk in iter_text_chunks(texts):
        words = Words.of(chunk)
        for list_idx in range(len(word_lists)):
            hits = np.isin(
                words.hashes,
                seeds.hashes[seeds.bounds[list_idx] : seeds.bounds[list_idx + 1]],
            )
            matches[offset + sequence_indices(words.bounds)[hits], list_idx] = True
        offset += len(chunk)
    return matches


def _fit_link(
    counts: _Counts, earlier: np.ndarray, target: np.ndarray, learn: np.ndarray
) -> ChainLink:
    """Fit a link on the texts in the training mask ``learn``, using forward feature selection on the residuals."""
    selected = np.empty(0, np.int64)
    positive = target & learn
    negative = ~target & learn
    if not positive.any():
        return ChainLink(selected, np.array([-20.0, 0.0, *np.zeros(earlier.shape[1])]))

    n_features = counts.features.max(initial=0) + 1
    n_positive = np.bincount(
        counts.features[positive[counts.texts]], minlength=n_features
    )
    n_negative = np.bincount(
        counts.features[negative[counts.texts]], minlength=n_features
    )
    is_predictive = (
        n_positive * negative.sum() >= _MIN_ODDS_RATIO * n_negative * positive.sum()
    )
    counts = counts.where(
        (is_predictive & (n_positive >= _MIN_POSITIVES))[counts.features]
    )
    candidates, candidate_idx = np.unique(counts.features, return_inverse=True)

    for _ in range(_SELECTION_STEPS):
        link = ChainLink(
            selected,
            _fit_logistic_regression(
                counts.design(selected, earlier)[learn], target[learn]
            ),
        )
        probs = link.probabilities(counts, earlier)
        gradient = np.bincount(
            candidate_idx, ((target - probs) * learn)[counts.texts] * counts.values
        )
        hessian_diag = np.bincount(
            candidate_idx,
            (probs * (1 - probs) * learn)[counts.texts] * counts.values**2,
        )
        gain = np.where(
            np.isin(candidates, selected),
            0,
            gradient.clip(0) ** 2 / (hessian_diag + _PENALTY),
        )
        best = np.argsort(-gain, kind="stable")[:_FEATURES_PER_STEP]
        if not (gain[best] >= _MIN_GAIN).any():
            break
        selected = np.union1d(selected, candidates[best[gain[best] >= _MIN_GAIN]])
    return link


def _fit_logistic_regression(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + _PENALTY / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - target) + _PENALTY * weights
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _PENALTY * np.eye(len(weights)), gradient
        )
        prev_loss = loss(weights)
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
