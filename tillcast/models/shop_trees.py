"""One boosted-tree model per shop. Small shops train within a task; large shops share distributed training passes."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.models.boosting import Booster, boost, boost_small_groups
from tillcast.models.kernels.arrays import to_matrix
from tillcast.models.kernels.leaves import LeafIndex
from tillcast.models.kernels.trees import BoostingSettings
from tillcast.models.tree_model import build_feature_array
from tillcast.operators.daily_features import SERIES_DAY_KEY
from tillcast.operators.ordering import add_row_numbers
from tillcast.operators.splits import in_split
from tillcast.schemas import BIGINT, DOUBLE, SAVED_TREES, extend_schema
from tillcast.session import get_cpu_bound_partition_count
from tillcast.sources.folders import materialize, create_scratch_folder

# About 40 MB of feature rows.
MAX_ROWS_PER_TASK = 500_000

# Target number of small shops per task, so that shops that train longer are balanced across cores.
_SHOPS_PER_TASK = 32

# Number of large shops trained together. Limits the trees in memory to about 250 MB, regardless of the shop count.
SHOPS_PER_COHORT = 512

SHOP_TREES = extend_schema(SAVED_TREES, shop_id=BIGINT)


def fit_shop_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    cohort_size: int = SHOPS_PER_COHORT,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Train a separate model for each shop with both 'train' and holdout rows, and return the retained trees.

    A shop with more than ``max_rows_per_task`` rows is distributed across tasks, which does not change its trees.
    """
    spark = df.sparkSession
    is_train = in_split("train")
    arrow_schema = to_arrow_schema(SHOP_TREES)
    has_both_splits = bool_or(is_train) & bool_or(~is_train)
    is_small = count("*") <= max_rows_per_task
    shops = df.groupBy("shop_id").agg(
        has_both_splits.alias("has_both"), is_small.alias("is_small")
    )
    shops = materialize(shops.where("has_both"))
    trees_folder = create_scratch_folder(spark)
    position = col("position")

    small_shops = shops.where("is_small")
    num_partitions = max(
        get_cpu_bound_partition_count(spark), small_shops.count() // _SHOPS_PER_TASK
    )
    small_df = df.join(small_shops, "shop_id", "left_semi").repartition(
        num_partitions, "shop_id"
    )
    (trees_folder / "small").write_parquet(
        boost_small_groups(
            small_df, "shop_id", features, settings, label, SERIES_DAY_KEY
        )
    )

    shops, num_large_shops = add_row_numbers(
        shops.where(~col("is_small")).select("shop_id"), ["shop_id"], "position"
    )
    for cohort in range(math.ceil(num_large_shops / cohort_size)):
        cohort_shops = shops.where(floor(position / cohort_size) == cohort)
        shop_ids = sorted(cohort_shops.toArrow()["shop_id"].to_pylist())
        cohort_df = df.where(col("shop_id").between(shop_ids[0], shop_ids[-1]))
        model_lookup = broadcast(
            cohort_shops.select("shop_id", (position % cohort_size).alias("model"))
        )
        boosters = {shop_id: Booster(features, settings) for shop_id in shop_ids}
        boost(
            cohort_df.join(model_lookup, "shop_id"),
            list(boosters.values()),
            label,
            SERIES_DAY_KEY,
        )
        trees = [
            pa.Table.from_pylist(
                [{"shop_id": shop_id, **tree} for tree in booster.kept_trees()],
                arrow_schema,
            )
            for shop_id, booster in boosters.items()
        ]
        (trees_folder / str(cohort)).write_parquet(
            spark.createDataFrame(pa.concat_tables(trees), SHOP_TREES)
        )
    return (trees_folder / "*").read_parquet(SHOP_TREES)


def score_by_shop(
    df: DataFrame,
    shop_trees: DataFrame,
    features: Sequence[str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add each shop's ``prediction``, dropping shops without a model. Large shops are salted to reduce skew."""
    salt_counts = df.groupBy("shop_id").agg(
        ceil(count("*") / max_rows_per_task).alias("_parts")
    )
    salted = (
        df.join(salt_counts, "shop_id")
        .withColumn("_part", pmod(xxhash64(*df.columns), "_parts"))
        .select(*df.columns, "_part", build_feature_array(features).alias("_features"))
    )
    replicated = shop_trees.join(salt_counts, "shop_id").withColumn(
        "_part", explode(sequence(lit(0), col("_parts") - 1))
    )
    input_columns = df.columns

    def score_group(group: pa.Table, trees: pa.Table) -> pa.Table:
        group = group if len(trees) else group.slice(0, 0)
        index = LeafIndex(trees.sort_by("tree_no").to_pylist(), features)
        predictions = index.predict(
            to_matrix(group["_features"].combine_chunks(), len(features))
        )
        return group.select(input_columns).append_column(
            "prediction", pa.array(predictions)
        )

    def group_by_salted_key(table: DataFrame):
        return table.repartition(
            get_cpu_bound_partition_count(df.sparkSession), "shop_id", "_part"
        ).groupBy("shop_id", "_part")

    return (
        group_by_salted_key(salted)
        .cogroup(group_by_salted_key(replicated))
        .applyInArrow(score_group, extend_schema(df.schema, prediction=DOUBLE))
    )
