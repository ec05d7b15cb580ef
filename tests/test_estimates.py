"""Tests that estimates stay within their error bounds and that random splits are exactly sized and uniform."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import to_sorted_rows
from tests.datasets import EDGE_CASE_ITEM_NAMES, sales, write_tables
from tillcast.operators.splits import split_at_random
from tillcast.plans import estimates


def assert_is_quantile(estimate, values: list, probability: float):
    assert estimate in values
    assert np.less(values, estimate).sum() <= (probability + 0.005) * len(values) + 1
    assert (
        np.less_equal(values, estimate).sum() >= (probability - 0.005) * len(values) - 1
    )


def test_approx_best_sellers_with_high_cardinality_items(spark, tmp_path):
    counts = Counter(
        dict(
            zip(EDGE_CASE_ITEM_NAMES, [20_000, 3000, 601, 600, 479, 400], strict=False)
        )
    )
    names = [
        *counts.elements(),
        *[f"order {n}" for n in range(60_000 - counts.total())],
        *[None] * 900,
    ]
    random.Random(0).shuffle(names)
    data_dir = write_tables(tmp_path, till_lines=[{"item": name} for name in names])
    actual = to_sorted_rows(estimates.approx_best_sellers(spark, data_dir))
    assert actual == [
        (name, pytest.approx(counts[name], abs=120), 60_000)
        for name in sorted(EDGE_CASE_ITEM_NAMES[:4])
    ]


def test_random_split_is_exact_uniform_and_deterministic_per_seed(spark, settings):
    settings({"spark.tillcast.blockRows": 500})
    df = spark.range(5003)
    split_rows = to_sorted_rows(split_at_random(df, ["id"]))
    is_train = np.array([split == "train" for _, split in split_rows])
    assert is_train.sum() == 4002
    assert np.abs(np.convolve(is_train, np.ones(1000), "valid") - 800).max() < 100
    assert to_sorted_rows(split_at_random(df.repartition(7), ["id"])) == split_rows
    assert to_sorted_rows(split_at_random(df, ["id"], seed=1)) != split_rows
