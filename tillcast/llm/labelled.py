"""Holdout folds and size-limited training samples for classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from tillcast.llm.frames import null_to_empty
from tillcast.sources.folders import materialize

CLASSES = (0, 1)

# Maximum fraction of a class's character budget that a single text may use.
_MAX_TEXT_FRACTION = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on a training sample. Whole texts are sampled until either limit is reached."""

    documents: int = 2_000
    characters: int = 8_000_000


@dataclass(frozen=True)
class Sample:
    """Labelled texts in random order. ``weights`` have mean 1 and restore the original class proportions."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    def prior_log_odds(self) -> float:
        """Return the log odds of label 1, smoothed with a pseudocount of 0.5 per class."""
        negative, positive = np.bincount(self.labels, self.weights, len(CLASSES)) + 0.5
        return float(np.log(positive / negative))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Sample the documents with the smallest id hashes, stratified by the 0/1 column ``label_col``.

    Excludes other label values and ids that are null, are missing from ``docs`` or have conflicting labels. Rows are
    deduplicated by id, keeping the lexicographically smallest text.
    """
    valid_labels_df = materialize(
        labels.filter(col(label_col).cast("int").isin(*CLASSES))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).cast("int").alias("highest"),
        )
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    negatives_df, positives_df = (
        valid_labels_df.filter(col("label") == value)
        .orderBy("draw")
        .limit(limits.documents)
        for value in CLASSES
    )
    cumulative_chars = F.sum(length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sampled_rows = (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(negatives_df.unionByName(positives_df)), "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("text").alias("text"))
        .filter(length("text") <= limits.characters * _MAX_TEXT_FRACTION)
        .withColumn("characters", cumulative_chars)
        .filter(col("characters") <= limits.characters)
        .collect()
    )
    sampled_rows.sort(key=lambda row: row.draw)
    class_counts = dict(valid_labels_df.groupBy("label").count().collect())
    classes = np.array([row.label for row in sampled_rows], np.int64)
    weights = (
        np.array([class_counts[row.label] for row in sampled_rows])
        / np.bincount(classes)[classes]
    )
    return Sample(
        [row.text for row in sampled_rows],
        classes,
        weights * len(sampled_rows) / max(weights.sum(), 1),
    )
