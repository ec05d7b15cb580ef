"""Load, save, score and evaluate a boosted-tree model stored as a table with one row per tree."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, arrow_udf, col, sqrt, when

from tillcast.errors import ModelError
from tillcast.models.kernels.arrays import to_matrix
from tillcast.models.kernels.leaves import LeafIndex
from tillcast.models.kernels.trees import find_early_stopping_rounds
from tillcast.operators.splits import in_split
from tillcast.schemas import SAVED_TREES
from tillcast.sources.folders import Folder

# A model is sent to every task, so its size is checked first. 500 trees of 31 leaves have 15,500 leaves in total.
MAX_LEAVES = 250_000

CURVE_SCHEMA = """round_no int, train_mae double, train_rmse double, holdout_mae double, holdout_rmse double,
    is_best boolean"""
_METADATA_SCHEMA = "features array<string>, settings string"


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of trees in boosting order. A prediction is the sum of the leaf values reached."""

    features: Sequence[str]
    trees: Sequence[dict]

    def __post_init__(self):
        unknown = {name for tree in self.trees for name in tree["split_feature"]} - set(
            self.features
        )
        if unknown:
            raise ModelError(f"the model splits on unknown features: {sorted(unknown)}")
        for tree in self.trees:
            nodes = [0, *tree["left_child"], *tree["right_child"]]
            if len(set(nodes)) < len(nodes):
                raise ModelError(
                    f"tree {tree['tree_no']} reaches a node in more than one way"
                )

    @classmethod
    def from_table(cls, saved_trees: DataFrame, features: Sequence[str]) -> TreeModel:
        num_leaves = saved_trees.agg(F.sum(array_size("leaf_value"))).first()[0] or 0
        if num_leaves > MAX_LEAVES:
            raise ModelError(
                f"the model has {num_leaves} leaves; at most {MAX_LEAVES} can be sent to the tasks"
            )
        trees = saved_trees.select(*SAVED_TREES.names).toArrow().to_pylist()
        return cls(features, sorted(trees, key=lambda tree: tree["tree_no"]))

    @classmethod
    def load(cls, folder: Folder) -> TreeModel:
        metadata = (
            (folder / "model_description.parquet")
            .read_parquet(_METADATA_SCHEMA)
            .first()
        )
        return cls.from_table(
            (folder / "saved_trees.parquet").read_parquet(SAVED_TREES),
            metadata.features,
        )

    def save(self, folder: Folder, settings: dict) -> None:
        """Write the trees and their metadata: the feature list and the training settings."""
        metadata = {"features": list(self.features), "settings": json.dumps(settings)}
        (folder / "saved_trees.parquet").write_rows(self.trees, SAVED_TREES)
        (folder / "model_description.parquet").write_rows([metadata], _METADATA_SCHEMA)

    def first(self, count: int) -> TreeModel:
        return TreeModel(self.features, self.trees[:count])

    @cached_property
    def index(self) -> LeafIndex:
        return LeafIndex(self.trees, self.features)

    def prediction(self, **overrides: str) -> Column:
        """Return the prediction column. ``overrides`` maps feature names to the columns to use in their place."""
        index = self.index
        num_features = len(self.features)

        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(index.predict(to_matrix(rows, num_features)))

        return arrow_udf(predict, "double")(
            build_feature_array([overrides.get(name, name) for name in self.features])
        )

    def error_curve(
        self, rows: DataFrame, label: str, metric: str, patience: int
    ) -> list[dict]:
        """Return the errors on the 'train' split and the remaining holdout rows for each round until early stopping.

        ``is_best`` marks the earliest round with the lowest holdout ``metric``. Without holdout rows the list is empty.
        """
        sums = self._error_sums(rows, label)
        metric_columns = []
        for name, condition in {
            "train": col("trains"),
            "holdout": ~col("trains"),
        }.items():
            count, absolute, squared = (
                F.sum(when(condition, col(column)))
                for column in ("rows", "absolute", "squared")
            )
            metric_columns += [
                (absolute / count).alias(f"{name}_mae"),
                sqrt(squared / count).alias(f"{name}_rmse"),
            ]
        curve = sorted(
            sums.groupBy("round_no")
            .agg(*metric_columns)
            .dropna(subset="holdout_mae")
            .collect()
        )
        best_round, stop_round = find_early_stopping_rounds(
            (point[f"holdout_{metric}"] for point in curve), patience
        )
        return [
            {**point.asDict(), "is_best": point.round_no == best_round}
            for point in curve[:stop_round]
        ]

    def _error_sums(self, rows: DataFrame, label: str) -> DataFrame:
        """Sum the errors for all rounds in one pass. Each batch emits only one row per round and split."""
        index = self.index
        num_features = len(self.features)
        rounds = np.arange(1, len(self.trees) + 1, dtype=np.int32)

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for is_train in batch["trains"].unique().to_pylist():
                    subset = batch.filter(pc.equal(batch["trains"], is_train))
                    absolute, squared = index.error_sums(
                        to_matrix(subset["features"], num_features),
                        subset["label"].to_numpy(),
                    )
                    yield pa.record_batch(
                        {
                            "round_no": rounds,
                            "trains": np.full(len(rounds), is_train),
                            "rows": np.full(len(rounds), len(subset)),
                            "absolute": absolute,
                            "squared": squared,
                        }
                    )

        return rows.select(
            build_feature_array(self.features).alias("features"),
            col(label).cast("double").alias("label"),
            in_split("train").alias("trains"),
        ).mapInArrow(
            sum_errors,
            "round_no int, trains boolean, rows bigint, absolute double, squared double",
        )


def build_feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into one array of doubles."""
    return array(*[col(name).cast("double") for name in features])
