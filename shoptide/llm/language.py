"""Language identification with a small byte-level CNN (based on Kim, 2014).

The network applies a byte embedding, convolutions of several widths, global max pooling and a softmax layer.
Each text is split into fixed-length windows that cover all of it, and the per-window probabilities are
averaged. Inference requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rlike, when

from shoptide.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    softmax,
    sum_by_sequence,
)
from shoptide.llm.texts import Texts, make_text_udf
from shoptide.llm.training import SampleLimit, sample_labelled_documents

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_PADDING = 256
_WINDOWS_PER_BATCH = 64
_WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class LanguageModel:
    """CNN language classifier.

    ``kernels`` has one column per filter, zero-padded to the maximum width. The padding token's embedding is zero.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    kernels: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities as a byte-weighted mean over its windows (zero if empty)."""
        lengths = np.diff(texts.bounds)
        offsets = lengths_to_offsets(-(-lengths // _WINDOW_BYTES))
        text_idx = sequence_indices(offsets)
        starts = texts.bounds[text_idx] + positions_in_sequence(offsets) * _WINDOW_BYTES
        ends = texts.bounds[text_idx + 1]
        byte_ids = _to_byte_ids(texts)
        pooled = np.empty((len(starts), len(self.output)), np.float32)
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = self.activations(
                self.spans(byte_ids, starts[batch], ends[batch])
            ).max(axis=0)
        weights = np.minimum(ends - starts, _WINDOW_BYTES) / lengths[text_idx]
        return sum_by_sequence(
            softmax(pooled.clip(0) @ self.output + self.bias) * weights[:, None],
            offsets,
        )

    def spans(
        self, byte_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the byte IDs in each receptive field, with shape (position, window, offset).

        Receptive fields can extend past the window boundary, up to ``ends``.
        """
        max_width = len(self.kernels) // self.embedding.shape[1]
        positions = np.arange(_WINDOW_BYTES + max_width - 1)[:, None] + starts
        windows = np.where(
            positions < ends, byte_ids.take(positions, mode="clip"), np.intp(_PADDING)
        )
        return sliding_window_view(windows, max_width, axis=0)

    def activations(self, spans: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (position, window, filter)."""
        inputs = self.embedding.take(spans, axis=0).reshape(-1, len(self.kernels))
        return (inputs @ self.kernels).reshape(*spans.shape[:2], -1)


def train_language_model(
    documents: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    embed_dim: int = 8,
    steps: int = 400,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageModel:
    """Fit the network with Adam on random windows from a sample of documents (``doc_id``, ``text``, ``lang``).

    The sample is capped by ``sample_limit``, balanced across languages, and excludes texts with no language label
    or no letters. The default size suits a handful of languages; increase the filters and steps to support more.
    """
    labels_df = documents.select("doc_id", col("lang").alias("label"))
    sample, labels = sample_labelled_documents(
        documents.where(_has_letter("text")), labels_df, sample_limit, balanced=True
    )
    texts, (languages, targets) = Texts.of(sample.to_pylist()), np.unique(
        np.array(labels, object), return_inverse=True
    )

    rng = np.random.default_rng(seed)
    kernel_mask = (
        np.arange(max(widths) * embed_dim)[:, None]
        < np.repeat(widths, filters_per_width) * embed_dim
    )
    # Masks select each layer's trainable weights. All other weights stay zero.
    masks = [
        np.broadcast_to(
            np.arange(_PADDING + 1)[:, None] < _PADDING, (_PADDING + 1, embed_dim)
        ),
        kernel_mask,
        np.ones((kernel_mask.shape[1], max(len(languages), 1)), bool),
        np.ones(max(len(languages), 1), bool),
    ]
    params = [
        0.2 * rng.standard_normal(mask.shape, np.float32) * mask for mask in masks
    ]
    model = LanguageModel(tuple(languages), *params)

    byte_ids = _to_byte_ids(texts)
    lengths = np.diff(texts.bounds)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, steps + 1 if labels else 0):
        text_idx = rng.integers(len(texts), size=_WINDOWS_PER_STEP)
        # Truncate many of the windows, since short texts are the hardest to classify.
        sizes = np.minimum(
            2 ** rng.uniform(2, 8, len(text_idx)), lengths[text_idx]
        ).astype(np.int64)
        starts = texts.bounds[text_idx] + rng.integers(lengths[text_idx] - sizes + 1)
        gradients = _compute_gradients(
            model, model.spans(byte_ids, starts, starts + sizes), targets[text_idx]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, mask, (exp_avg, exp_avg_sq), gradient in zip(
            params, masks, moments, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= step_size * mask * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

    Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has no letters, or if the
    model has no languages.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: Texts) -> pa.Array:
        probs = np.column_stack([np.zeros(len(texts)), model.probabilities(texts)])[
            :, : len(labels)
        ]
        predictions = [
            pa.array(labels[probs.argmax(axis=1)], pa.string()),
            pa.array(probs.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])

    text = col(text) if isinstance(text, str) else text
    return make_text_udf(predict_batch, "lang string, score double")(
        when(_has_letter(text), text)
    )


def _has_letter(text: Column | str) -> Column:
    return rlike(text, lit(r"\p{L}"))


def _to_byte_ids(texts: Texts) -> np.ndarray:
    return np.frombuffer(texts.data.lower(), np.uint8)


def _compute_gradients(
    model: LanguageModel, spans: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradient of the mean cross-entropy loss for each layer.

    With max pooling, gradients flow only through the span with each filter's highest activation.
    """
    activations = model.activations(spans)
    window_idx = np.arange(len(targets))
    pooled = activations.max(axis=0).clip(0)
    d_logits = softmax(pooled @ model.output + model.bias)
    d_logits[window_idx, targets] -= 1
    d_logits /= len(targets)

    d_pooled = (d_logits @ model.output.T) * (pooled > 0)
    max_spans = spans[activations.argmax(axis=0), window_idx[:, None]]
    inputs = model.embedding[max_spans].reshape(*pooled.shape, -1)
    d_inputs = (d_pooled[:, :, None] * model.kernels.T).reshape(max_spans.size, -1)
    d_embedding = np.column_stack(
        [np.bincount(max_spans.ravel(), grad, _PADDING + 1) for grad in d_inputs.T]
    )
    return [
        d_embedding,
        np.einsum("wfi,wf->if", inputs, d_pooled),
        pooled.T @ d_logits,
        d_logits.sum(axis=0),
    ]
