"""Tests for physical plan properties that determine whether a job scales."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count

from tests.compare import assert_same_rows
from tests.datasets import frame
from tillcast.operators import till_lines
from tillcast.operators.baskets import compute_co_occurrences
from tillcast.sources.folders import Folder, materialize
from tillcast.sources.store import Store
from tillcast.streaming.sales import BINS, RECEIPTS


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_materialize_compresses_sequential_ids(spark):
    materialized_df = materialize(
        spark.range(2**40, 2**40 + 300_000, numPartitions=1), compact=True
    )
    assert (
        sum(Folder(spark, file).size() for file in materialized_df.inputFiles())
        < 30_000
    )
    assert materialized_df.agg(F.sum("id")).first()[0] == sum(
        range(2**40, 2**40 + 300_000)
    )


def test_get_first_and_last_lines_prunes_rows_before_sorting(spark):
    lines_df = spark.range(50_000).selectExpr(
        "id AS line_no", "IF(id < 3, 7, NULLIF(id % 2, 0)) AS shop_id"
    )
    result_df = till_lines.get_first_and_last_lines(lines_df, 5)
    expected = []
    for shop, line_numbers in {
        7: range(3),
        1: range(3, 50_000, 2),
        None: range(4, 50_000, 2),
    }.items():
        for side, ordered in (("first", line_numbers), ("last", line_numbers[::-1])):
            expected += [
                (shop, side, rank, line_no)
                for rank, line_no in enumerate(ordered[:5], 1)
            ]
    assert_same_rows(result_df, expected)
    assert spark.read.parquet(*result_df.inputFiles()).count() < 100


def test_co_occurrences_split_large_baskets_into_small_tiles(spark):
    pairs_df = compute_co_occurrences(
        frame(
            spark, "item_ids array<bigint>", [(list(range(300)),), ([0, 299],), ([7],)]
        )
    )
    tiles_df = spark.read.parquet(*pairs_df.inputFiles())
    assert tuple(tiles_df.agg(count("*"), F.max(array_size("items"))).first()) == (
        55 + 2,
        32,
    )
    assert tuple(pairs_df.agg(count("*"), F.sum("together")).first()) == (
        300 * 299,
        300 * 299 + 2,
    )
    assert tuple(pairs_df.filter("item_a = 299 AND item_b = 0").first()) == (
        299,
        0,
        2,
        2,
        2,
        1.0,
        1.5,
    )


def test_scattered_lookup_filters_unmatched_days_before_shuffle(spark, out, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = replace(BINS, scattered=True)
    bins = [
        (shop, datetime(2024, 1, day, hour), 1)
        for shop in (1, 2)
        for day in range(1, 30)
        for hour in (9, 10)
    ]
    store = Store(out, [table])
    lookup_rows = [bins[0], bins[-1]]
    store.write(table, frame(spark, table.schema, bins), in_bulk=True)
    store.commit()
    matched_df = store.read(
        table, matching=frame(spark, table.schema, lookup_rows).select(*table.key)
    )
    assert re.search(
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin .*_mark",
        get_final_plan(matched_df),
    )
    assert_same_rows(matched_df, lookup_rows)


def test_lookup_pushes_down_day_filter(spark, out):
    store = Store(out, [BINS])
    bins = [(1, datetime(1970, 1, day), 1) for day in (2, 3, 4)]
    store.write(BINS, frame(spark, BINS.schema, bins))
    store.commit()
    matched_df = store.read(
        BINS, matching=frame(spark, BINS.schema, bins[1:2]).select(*BINS.key)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_day,2\)", get_final_plan(matched_df)
    )
    assert matched_df.count() == 1


def test_lookup_filters_old_receipts_before_any_shuffle(spark, out):
    store = Store(out, [RECEIPTS])
    for transaction_nos in (range(50), range(40, 90)):
        store.write(
            RECEIPTS,
            frame(
                spark,
                RECEIPTS.schema,
                [{"shop_id": 1, "transaction_no": n} for n in transaction_nos],
            ),
        )
        store.commit()
    matched_df = store.read(
        RECEIPTS,
        matching=frame(
            spark, "shop_id bigint, transaction_no bigint", [(1, 45), (1, 99)]
        ),
    )
    plan = get_final_plan(matched_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index(">= _lowest")
    assert [row.transaction_no for row in matched_df.collect()] == [45]
