"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017).

Each character n-gram of a word has a small embedding. A text is represented by the mean of its n-gram embeddings,
which a linear softmax layer maps to two class probabilities. Embeddings and softmax are trained jointly. An unseen
misspelling shares most of its n-grams with the intended word, so it gets a similar embedding.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.batches import (
    logistic,
    offsets_to_row_indices,
    iter_string_slices,
    make_text_udf,
)
from tillcast.llm.labelled import CLASSES, Sample, SampleLimits, labelled_sample
from tillcast.llm.words import Words, character_mask, folding_table

# A two-class softmax depends only on the second logit minus the first.
_CLASS_SIGNS = np.array([-1.0, 1.0])

# Pseudo-count that smooths an n-gram's gradient, as if it also occurred in this many texts where it had no signal.
_VARIANCE_PRIOR = 10

# Approximate divisors of the Newton step for the embeddings, softmax weights and bias. Without damping, the weights
# would amplify the first few n-grams learned until no residual was left to learn the others from.
_DAMPING = (1, 12, 1)


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters of the subword classifier.

    ``padding`` neutral subwords are added to every bag so that a single n-gram cannot dominate a short text.

    Each n-gram's step is scaled by its signal-to-noise ratio raised to the power ``focus``. A high value updates only
    the n-grams that clearly explain the residuals, which is needed to detect a few abusive words in a long text.
    """

    orders: range = range(3, 7)
    bucket_bits: int = 20
    dimensions: int = 8
    padding: int = 500
    epochs: int = 30
    focus: float = 12
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per n-gram hash bucket, plus the softmax weights and bias."""

    settings: SubwordSettings
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return the mean subword embedding of each text or word in a small batch."""
        return _NgramBags(texts, self.settings).mean_vectors(self.vectors)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    settings: SubwordSettings = SubwordSettings(),
) -> ToxicityModel:
    """Fit the classifier on a sample, limited by ``bound``, of the documents labelled 1 (toxic) or 0 in ``labels``.

    If either class is missing, the model always predicts the smoothed fraction of toxic labels (0.5 with no labels).
    """
    return _train(labelled_sample(docs, labels, label, bound), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with the probability that the full ``text`` is toxic.

    Each row is scored independently, without a shuffle. Null texts and texts with no words are scored on padding alone.
    """
    # Mean pooling and the output layer are both linear, so tasks need only a scalar per bucket, not its embedding.
    margins = (
        model.vectors @ (model.weights @ _CLASS_SIGNS).astype(np.float32)
    ).astype(np.float32)
    settings = model.settings
    bias = model.bias @ _CLASS_SIGNS
    folding = _word_folding()

    def score_batch(texts: list[str]) -> pa.Array:
        words = Words(texts, folding)
        total = float(margins[0]) * settings.padding
        count = settings.padding
        for buckets in words.ngrams(settings.orders, settings.bucket_bits):
            has_ngram = buckets > 0
            total += np.add.reduceat(
                margins.take(buckets) * has_ngram,
                words.text_offsets[:-1],
                dtype=np.float64,
            )
            count += np.add.reduceat(has_ngram, words.text_offsets[:-1], dtype=np.int64)
        return pa.array(logistic(bias + total / count))

    return docs.withColumn(name, make_text_udf(score_batch, "double")("text"))


class _NgramBags:
    """Sparse text-by-bucket matrix of relative n-gram frequencies, stored in CSR blocks. Bucket 0 is the padding."""

    def __init__(self, texts: Sequence[str], settings: SubwordSettings):
        self.width = 1 << settings.bucket_bits
        folding = _word_folding()
        self.blocks = [
            self._block(Words(batch, folding), settings)
            for batch in iter_string_slices(texts)
        ]

    def mean_vectors(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.mean(np.ascontiguousarray(column)) for column in vectors.T]
        )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over the subwords of each text."""
        means = [
            np.add.reduceat(bucket_values[buckets] * freqs, offsets[:-1])
            for offsets, buckets, freqs in self.blocks
        ]
        return np.concatenate(means)

    def spread(self, text_values: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum ``text_values`` per bucket, weighted by the bucket's relative frequency raised to ``power``."""
        totals = np.zeros(self.width)
        for offsets, buckets, freqs in self.blocks:
            block_values, text_values = np.split(text_values, [len(offsets) - 1])
            np.add.at(
                totals,
                buckets,
                np.repeat(block_values, np.diff(offsets)) * freqs**power,
            )
        return totals

    def typical_share(self) -> float:
        """Return the relative frequency of a subword that occurs once in a text of median length."""
        min_freqs = [
            np.minimum.reduceat(freqs, offsets[:-1])
            for offsets, _, freqs in self.blocks
        ]
        return float(np.median(np.concatenate(min_freqs)))

    def _block(
        self, words: Words, settings: SubwordSettings
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        base = offsets_to_row_indices(words.text_offsets) * self.width
        flat_indices = np.concatenate(
            [
                base + buckets
                for buckets in words.ngrams(settings.orders, settings.bucket_bits)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        offsets = np.searchsorted(
            flat_indices, np.arange(len(words.text_offsets)) * self.width
        )
        counts[offsets[:-1]] = settings.padding
        freqs = counts / np.repeat(
            np.add.reduceat(counts, offsets[:-1]), np.diff(offsets)
        )
        return (
            offsets,
            (flat_indices % self.width).astype(np.int32),
            freqs.astype(np.float32),
        )


def _train(sample: Sample, settings: SubwordSettings) -> ToxicityModel:
    """Minimize cross-entropy by full-batch descent, choosing all step sizes jointly with one Newton step per epoch."""
    rng = np.random.default_rng(settings.seed)
    vectors = (
        rng.random((1 << settings.bucket_bits, settings.dimensions), np.float32) - 0.5
    ) / settings.dimensions
    weights = rng.normal(size=(settings.dimensions, len(CLASSES)))
    bias = _CLASS_SIGNS / 2 * sample.prior_log_odds()
    if len(set(sample.labels)) < len(CLASSES):
        return ToxicityModel(settings, vectors, np.zeros_like(weights), bias)

    bags = _NgramBags(sample.texts, settings)
    hidden = bags.mean_vectors(vectors)
    variance_prior = _VARIANCE_PRIOR * bags.typical_share() ** 2
    for _ in range(settings.epochs):
        probs = logistic((hidden @ weights + bias) @ _CLASS_SIGNS)
        errors = (probs - sample.labels) * sample.weights
        curvature = (
            np.maximum(probs * (1 - probs), (probs - sample.labels) ** 2)
            * sample.weights
        )
        bucket_direction = _snr_weighted_direction(
            bags, errors, curvature, variance_prior, settings.focus
        )
        text_direction = bags.mean(bucket_direction)
        weight_direction = -errors @ hidden

        jacobian = np.column_stack(
            [text_direction, hidden @ weight_direction, np.ones(len(hidden))]
        )
        vector_step, weight_step, bias_step = _step_sizes(jacobian, errors, curvature)
        margin_direction = (
            weights @ _CLASS_SIGNS / np.sum((weights @ _CLASS_SIGNS) ** 2)
        )
        vectors += np.outer(
            np.float32(vector_step * bucket_direction), np.float32(margin_direction)
        )
        hidden += np.outer(vector_step * text_direction, margin_direction)
        weights += np.outer(weight_step * weight_direction, _CLASS_SIGNS / 2)
        bias += bias_step * _CLASS_SIGNS / 2
    return ToxicityModel(settings, vectors, weights, bias)


def _snr_weighted_direction(
    bags: _NgramBags,
    errors: np.ndarray,
    curvature: np.ndarray,
    variance_prior: float,
    snr_power: float,
) -> np.ndarray:
    """Return each bucket's negative gradient divided by its variance, damped where the signal-to-noise ratio is low."""
    eps = np.finfo(np.float32).tiny
    gradient = bags.spread(errors)
    variance = (
        bags.spread(np.maximum(errors**2, curvature), power=2)
        + variance_prior * np.max(errors**2)
        + eps
    )
    snr = np.abs(gradient) / np.sqrt(variance)
    return -gradient / variance * (snr / (snr.max() + eps)) ** snr_power


def _step_sizes(
    jacobian: np.ndarray, errors: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Compute damped Newton step sizes. Each ``jacobian`` column is one direction's effect on each text's log odds."""
    scale = np.abs(jacobian).max(axis=0) + np.finfo(np.float32).tiny
    jacobian = jacobian / scale
    hessian = (jacobian.T * curvature) @ jacobian
    np.fill_diagonal(hessian, hessian.diagonal() * _DAMPING + 1e-3)
    return -np.linalg.solve(hessian, jacobian.T @ errors) / scale


def _word_folding() -> np.ndarray:
    """Build the case-folding table. Digits count as word characters because they often substitute for letters."""
    return folding_table(character_mask(r"[\p{L}\p{M}\p{N}]"))
