"""Tests for boosted trees: scoring against a reference traversal, model validation and training kernels."""

import json
import logging
import math
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.by_hand import predict_with_trees
from tests.compare import run_sql
from tests.datasets import frame, random_trees, sales
from tillcast.errors import ModelError
from tillcast.models import tree_model
from tillcast.models.kernels.leaves import LeafIndex
from tillcast.models.kernels.trees import (
    Tree,
    build_level_histograms,
    serialize_tree,
    find_early_stopping_rounds,
)
from tillcast.models.tree_model import TreeModel
from tillcast.operators.daily_features import DAILY_FEATURES
from tillcast.plans import features_sql
from tillcast.schemas import SAVED_TREES

ROUNDS = 30


@pytest.fixture(scope="module")
def days(patterned_dir):
    """Return the daily training table, indexed by shop, item and date."""
    training_pdf = run_sql(patterned_dir, features_sql.DAILY_TRAINING_TABLE).to_pandas()
    return training_pdf.set_index(["shop_id", "item_id", "sale_date"]).sort_index()


def mae(pdf, prediction_col="prediction") -> float:
    return (pdf.sales - pdf[prediction_col]).abs().mean()


def mean_baseline_mae(daily_pdf) -> float:
    return (
        (
            daily_pdf.query("split == 'test'").sales
            - daily_pdf.query("split == 'train'").sales.mean()
        )
        .abs()
        .mean()
    )


@pytest.mark.parametrize(
    "count, depth", [(150, 3), (4, 9)], ids=["many_trees", "large_trees"]
)
def test_bitmask_scoring_matches_reference_traversal(count, depth):
    model = random_trees(count, depth)
    values = [*range(-1, 9), 2.5, math.inf, -math.inf, math.nan]
    rows = np.random.default_rng(0).choice(values, (200, len(DAILY_FEATURES)))
    leaf_values = [
        [
            predict_with_trees([tree], dict(zip(DAILY_FEATURES, row, strict=True)))
            for tree in model
        ]
        for row in rows
    ]
    index = LeafIndex(model, DAILY_FEATURES)
    assert np.allclose(index.running_sums(rows), np.cumsum(leaf_values, axis=1))
    assert np.allclose(index.predict(rows), np.sum(leaf_values, axis=1))


def test_early_stopping_selects_first_minimum_within_patience():
    assert find_early_stopping_rounds([5, 4, 4, 6, 3], patience=2) == (2, 4)
    assert find_early_stopping_rounds([5, 4, 4, 6, 3], patience=3) == (5, 5)
    assert find_early_stopping_rounds([], patience=2) == (0, 0)


def test_rejects_models_with_unknown_features_or_too_many_leaves(spark, monkeypatch):
    trees_df = frame(
        spark, SAVED_TREES, [serialize_tree(1, (0, 1.0, 2.0, 3.0), ["moon_phase"])]
    )
    with pytest.raises(ModelError, match="moon_phase"):
        TreeModel.from_table(trees_df, DAILY_FEATURES)
    monkeypatch.setattr(tree_model, "MAX_LEAVES", 1)
    with pytest.raises(ModelError, match="2 leaves"):
        TreeModel.from_table(trees_df, ["moon_phase"])


def test_rejects_tree_with_cycle():
    with pytest.raises(ModelError, match="tree 7"):
        TreeModel(
            DAILY_FEATURES,
            [
                serialize_tree(7, (0, 1.0, 2.0, 3.0), DAILY_FEATURES)
                | {"left_child": [0]}
            ],
        )


@pytest.mark.parametrize("depth", [1, 5, 10])
def test_single_pass_builds_per_tree_histograms_from_sampled_rows(depth):
    rng = np.random.default_rng(depth)
    num_bins = np.array([3, 255, 1, 40])
    bins = rng.integers(num_bins[:, None], size=(4, 999)).astype(np.uint8)
    residuals = rng.integers(-99, 99, 999) / 8
    assignments, expected_histograms = [], []
    for levels in reversed(range(depth)):
        features = rng.integers(4, size=2**levels - 1)
        tree = Tree(
            features, np.uint8(rng.integers(num_bins[features])), np.zeros(2**levels)
        )
        nodes = np.zeros(999, int)
        for _ in range(levels):
            nodes = (
                2 * nodes
                + 1
                + (bins[tree.features[nodes], np.arange(999)] > tree.cuts[nodes])
            )
        leaves = tree.leaves_of(bins)
        is_sampled = rng.random(999) < 0.8
        assert np.array_equal(leaves, nodes - len(features))
        assignments.append((np.where(is_sampled, leaves, 2**levels), 2**levels))
        expected_histograms.append(np.zeros((2, 2**levels, num_bins.sum())))
        for row in np.flatnonzero(is_sampled):
            expected_histograms[-1][
                :, leaves[row], np.cumsum(num_bins) - num_bins + bins[:, row]
            ] += [[1], [residuals[row]]]
    for actual, expected in zip(
        build_level_histograms(assignments, bins, residuals, num_bins),
        expected_histograms,
        strict=True,
    ):
        assert np.array_equal(actual, expected)


def test_low_cardinality_features_share_one_pass_with_separate_histograms():
    rng = np.random.default_rng(0)
    num_bins = np.array([7, 255, 2, 1, 5])
    bins = rng.integers(num_bins[:, None], size=(5, 4000)).astype(np.uint8)
    residuals = rng.integers(-99, 99, 4000) / 8
    nodes = rng.integers(3, size=4000).astype(np.uint8)
    with patch.object(np, "add", wraps=np.add) as add_spy:
        (histograms,) = build_level_histograms([(nodes, 2)], bins, residuals, num_bins)
    assert add_spy.at.call_count == 2
    for node in (0, 1):
        for actual, weights in zip(
            histograms[:, node],
            (nodes == node, residuals * (nodes == node)),
            strict=True,
        ):
            assert np.array_equal(
                actual,
                np.concatenate(
                    [
                        np.bincount(feature_bins, weights, n)
                        for feature_bins, n in zip(bins, num_bins)
                    ]
                ),
            )
