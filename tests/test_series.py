"""Tests that chunking long series into blocks preserves results and distributes skewed keys."""

import operator
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lag, lit, when

from tests.compare import assert_same_rows, to_sorted_rows
from tests.datasets import frame
from tillcast.operators import series as series_module
from tillcast.operators.dictionary import encode_items
from tillcast.operators.ordering import (
    iter_incremental_loads,
    add_row_numbers,
    find_split_boundary,
    floor_fraction,
)
from tillcast.operators.series import (
    BLOCK_COLUMN,
    BLOCK_ROWS_SETTING,
    LAYOUT_COLUMNS,
    Series,
)

UNCHUNKED_SERIES = Series(["key"], ["time", "id"])


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3
    times = [None, 5, 5, 5]
    records = [
        (
            rng.choice([*keys, f"k{n % 30}"]),
            rng.choice([*times, n % 40]),
            n,
            rng.randrange(99),
        )
        for n in range(900)
    ]
    return frame(
        spark, "key string, time int, id bigint, value int", records
    ).repartition(5)


def neighbours(window):
    return {
        "before": lag("value", 3).over(window),
        "around": F.sum("value").over(window.rowsBetween(-2, 3)),
    }


@pytest.mark.parametrize("block_rows", [8, 60])
def test_chunked_windows_and_running_aggregates_match_unchunked(
    rows, settings, block_rows
):
    settings({BLOCK_ROWS_SETTING: block_rows})
    chunked = UNCHUNKED_SERIES.cut_to_fit(rows)
    assert len(chunked.cuts) > 5
    assert_same_rows(
        chunked.with_columns(rows, 3, neighbours),
        UNCHUNKED_SERIES.with_columns(rows, 3, neighbours),
    )
    for agg_args in [(col("value"), F.max, greatest), (lit(1), F.sum, operator.add)]:
        assert_same_rows(
            chunked.with_running(rows, "so_far", *agg_args),
            UNCHUNKED_SERIES.with_running(rows, "so_far", *agg_args),
        )


def test_may_be_cut_identifies_chunked_keys_including_null(rows, tiny_blocks):
    chunked = UNCHUNKED_SERIES.cut_to_fit(rows)
    assert to_sorted_rows(
        rows.filter(chunked.may_be_cut()).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert_same_rows(rows.filter(~chunked.may_be_cut()), rows.filter("key <> 'hot'"))
    assert_same_rows(rows.filter(~UNCHUNKED_SERIES.may_be_cut()), rows)


def test_windows_span_empty_and_single_row_blocks(rows):
    boundaries = UNCHUNKED_SERIES.collect_places(rows.orderBy("key", "time", "id"))
    chunked = replace(
        UNCHUNKED_SERIES,
        cuts=[
            boundaries[n] for n in sorted(random.Random(1).choices(range(900), k=400))
        ],
    )
    assert_same_rows(
        chunked.with_columns(rows, 3, neighbours),
        UNCHUNKED_SERIES.with_columns(rows, 3, neighbours),
    )


def test_duplicate_rows_keep_distinct_positions_at_block_boundaries(rows, tiny_blocks):
    duplicates_df = rows.withColumn("copy", explode(lit([1, 2, 3, 4]))).drop("copy")
    chunked = UNCHUNKED_SERIES.cut_to_fit(duplicates_df)
    assert_same_rows(
        chunked.with_columns(duplicates_df, 3, neighbours),
        UNCHUNKED_SERIES.with_columns(duplicates_df, 3, neighbours),
    )


def test_join_groups_distributes_large_groups_and_matches_native_join(
    rows, tiny_blocks
):
    groups_df = rows.groupBy("key", "time").count().filter("count <> 2")
    expected_df = rows.join(groups_df, ["key", "time"])
    joined_df = UNCHUNKED_SERIES.cut_to_fit(rows).join_groups(rows, groups_df, "time")
    assert (
        joined_df.filter("key = 'hot' AND time = 5")
        .select(BLOCK_COLUMN)
        .distinct()
        .count()
        > 5
    )
    assert_same_rows(joined_df.drop(*LAYOUT_COLUMNS), expected_df)
    assert_same_rows(UNCHUNKED_SERIES.join_groups(rows, groups_df, "time"), expected_df)


def test_window_after_join_groups_matches_unchunked(rows, tiny_blocks):
    groups_df = rows.groupBy("key", "time").count().filter("count <> 2")
    chunked = UNCHUNKED_SERIES.cut_to_fit(rows)
    result_df = chunked.with_columns(
        chunked.join_groups(rows, groups_df, "time"), 3, neighbours
    )
    assert_same_rows(
        result_df,
        UNCHUNKED_SERIES.with_columns(
            rows.join(groups_df, ["key", "time"]), 3, neighbours
        ),
    )


def test_large_dictionary_encodes_frequent_rare_unknown_and_null_items(
    spark, rows, tiny_blocks
):
    dictionary_df = frame(
        spark,
        "item string, item_id bigint",
        [("hot", 0), *[(f"k{n}", n) for n in range(5, 60)]],
    )
    lines_df = rows.select(
        "id",
        when(col("id") < 200, "hot but unknown").otherwise(col("key")).alias("item"),
    )
    assert_same_rows(
        encode_items(lines_df, dictionary_df),
        lines_df.join(dictionary_df, "item", "left").drop("item"),
    )


def test_skewed_key_with_identical_times_is_split_across_blocks(spark, settings):
    settings({BLOCK_ROWS_SETTING: 1000})
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    skewed_df = spark.range(90_000).select("id", key.alias("key"), lit(0).alias("time"))
    chunked = UNCHUNKED_SERIES.cut_to_fit(skewed_df)
    assert {boundary["key"] for boundary in chunked.cuts} == {"-1"}
    assert (
        chunked.with_block(skewed_df)
        .groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4000
    )


def test_uniformly_distributed_keys_are_not_chunked(spark, tiny_blocks):
    uniform_df = spark.range(600_000).select(
        "id", (col("id") % 6000).alias("key"), lit(0).alias("time")
    )
    assert not UNCHUNKED_SERIES.cut_to_fit(uniform_df).cuts


def test_row_numbers_are_consecutive(rows, tiny_blocks):
    numbered_df, row_count = add_row_numbers(
        rows, ["key", "time", "id"], "position", start=10
    )
    assert row_count == 900
    assert [row[-1] for row in to_sorted_rows(numbered_df)] == list(range(10, 910))


@pytest.mark.parametrize("fraction", [0, 0.29, 0.8, 1])
def test_split_boundary_is_exact_with_oversized_blocks(
    rows, tiny_blocks, monkeypatch, fraction
):
    monkeypatch.setattr(series_module, "MAX_BLOCKS", 3)
    sorted_keys = [*to_sorted_rows(rows.select("time", "id")), None]
    boundary = rows.select(find_split_boundary(rows, ["time", "id"], fraction)).first()[
        0
    ]
    assert boundary == sorted_keys[floor_fraction(900, fraction)]


def test_floor_fraction_avoids_floating_point_error():
    assert (floor_fraction(7, 0.8), floor_fraction(100, 0.29)) == (5, 29)


def test_incremental_loads_yield_each_row_once_in_order_with_large_ids(spark):
    ids = [2**60 + n for n in range(0, 3000, 7)]
    loads = [
        load_df
        for load_df, _ in iter_incremental_loads(
            frame(spark, "id bigint", zip(ids)), "id", 3
        )
    ]
    assert len(loads) == 3
    assert [row[0] for load_df in loads for row in to_sorted_rows(load_df)] == ids
