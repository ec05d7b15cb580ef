"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text compresses better with the dictionary of the
class it resembles. The per-byte difference between its two compressed sizes is converted to a probability by a logistic
regression fitted on labelled texts held out from dictionary training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillcast.llm.batches import logistic, make_text_udf
from tillcast.llm.labelled import CLASSES, Sample, SampleLimits, labelled_sample

# Candidate dictionary sizes. The one with the lowest calibration loss is selected.
DICTIONARY_BYTES = (4_096, 16_384, 65_536)

# Compress in chunks of at most this size. Otherwise, matches within a long text would outweigh the dictionary.
_CHUNK_BYTES = 512

# Smoothing strength: at this text length, the compression signal and the class prior have equal weight.
_PRIOR_BYTES = 384

_COMPRESSION_LEVEL = 3
_RIDGE = 1e-4
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) dictionaries and the coefficients mapping ``compression_features`` to the log odds of good."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray

    def score(self, texts: Sequence[str]) -> np.ndarray:
        return logistic(
            compression_features(texts, self.dictionaries) @ self.coefficients
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model on a sample, limited by ``bound``, of the documents labelled 1 (good) or 0 (bad) in ``labels``.

    Half of each class is used for dictionary training and the other half for calibration. If either class has fewer
    than two texts, every score is the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    sample = labelled_sample(docs, labels, label, bound)
    if np.bincount(sample.labels, minlength=len(CLASSES)).min() < 2:
        return QualityModel((b"", b""), np.array([sample.prior_log_odds(), 0, 0]))
    _, model = min(
        (_fit_at_size(sample, size) for size in DICTIONARY_BYTES),
        key=lambda result: result[0],
    )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with the probability that the full ``text`` is good.

    Returns one row per input row, without a shuffle. Null or empty text gets the base rate.
    """
    return docs.withColumn(
        name,
        make_text_udf(lambda texts: pa.array(model.score(texts)), "double")("text"),
    )


def compression_features(
    texts: Sequence[str], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's features: intercept, length shrinkage factor and the good dictionary's savings per byte."""
    compress_bad, compress_good = (
        _make_compressor(dictionary).compress for dictionary in dictionaries
    )
    encoded = [text.encode() for text in texts]
    lengths = np.array([len(data) for data in encoded])
    savings = np.array(
        [
            sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _split_into_chunks(data)
            )
            for data in encoded
        ]
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            lengths / (lengths + _PRIOR_BYTES),
            savings / (lengths + _PRIOR_BYTES),
        ]
    )


def _fit_at_size(sample: Sample, dictionary_bytes: int) -> tuple[float, QualityModel]:
    """Fit with the given dictionary size and return the log loss on the calibration split and the model."""
    class_indices = [np.flatnonzero(sample.labels == label) for label in CLASSES]
    bad_dict, good_dict = (
        _train_dictionary([sample.texts[i] for i in indices[::2]], dictionary_bytes)
        for indices in class_indices
    )
    holdout = np.concatenate([indices[1::2] for indices in class_indices])
    features = compression_features(
        [sample.texts[i] for i in holdout], (bad_dict, good_dict)
    )
    loss, coefficients = _calibrate(
        features,
        sample.labels[holdout],
        sample.weights[holdout],
        sample.prior_log_odds(),
    )
    return loss, QualityModel((bad_dict, good_dict), coefficients)


def _train_dictionary(texts: Sequence[str], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text.encode())]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size]


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression by Newton's method with step halving. The intercept is fixed at ``prior``."""
    x = features[:, 1:]

    def loss(slopes: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (prior + x @ slopes))
            + _RIDGE / 2 * slopes @ slopes
        )

    slopes = np.zeros(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = logistic(prior + x @ slopes)
        hessian = (x.T * (weights * probs * (1 - probs))) @ x + _RIDGE * np.eye(
            len(slopes)
        )
        step = np.linalg.solve(
            hessian, x.T @ (weights * (probs - labels)) + _RIDGE * slopes
        )
        slopes = min((slopes - step / 2**halvings for halvings in range(8)), key=loss)
    return loss(slopes), np.array([prior, *slopes])


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _split_into_chunks(data: bytes) -> list[bytes]:
    """Split ``data`` into roughly equal chunks of at most ``_CHUNK_BYTES``."""
    num_chunks = -(-len(data) // _CHUNK_BYTES)
    return [
        data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]
