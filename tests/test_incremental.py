"""Tests that incremental loads into stored tables are atomic and idempotent."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, run_sql
from tests.datasets import frame, sales, make_upload
from tests.faults import FAILURE_MESSAGE, inject_failure
from tillcast.errors import DataError
from tillcast.incremental.facts import FACT_TABLES, STORED_FACT
from tillcast.incremental.features import (
    FEATURE_TABLES,
    STORED_FEATURES,
    update_daily_features,
)
from tillcast.incremental.uploads import (
    DAILY_ITEM_SALES,
    UPLOAD_TABLES,
    apply_uploads,
)
from tillcast.operators.daily_features import build_daily_training_table
from tillcast.plans import enrichment
from tillcast.plans.enrichment_sql import REBUILT_FACT, RESTATED_SALES
from tillcast.schemas import INT, SALES_FACT, TILL_FILES, struct_of
from tillcast.sources import store as store_module
from tillcast.sources.store import Store, Table


def test_store_applies_upserts_and_deletes_across_compactions(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    table, rng, expected = (
        Table("values", struct_of(key=INT, value=INT), ["key"]),
        random.Random(0),
        {},
    )
    for load_id in range(8):
        changes = {
            key: rng.choice([[None], [load_id], [load_id, -load_id]])
            for key in rng.sample(range(9), 4)
        }
        changes_df = frame(
            spark,
            table.schema,
            [(key, value) for key, values in changes.items() for value in values],
        )
        store = Store(out, [table])
        store.write(table, changes_df, deleted=col("value").isNull())
        store.commit()
        expected |= changes
        active_rows = [
            (key, value)
            for key, values in expected.items()
            for value in values
            if value is not None
        ]
        assert_same_rows(store.read(table), active_rows)


def test_compacts_small_loads_without_rewriting_large_initial_load(
    spark, out, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    table = Table("values", struct_of(key=INT, value=INT), ["key"])
    store = Store(out, [table])
    store.write(
        table,
        spark.range(50_000).select(
            col("id").cast("int").alias("key"), F.hash("id").alias("value")
        ),
    )
    store.commit()
    for change in [(0, None), (1, 10), (2, None), (2, 20), (1, 11)]:
        store.write(
            table, frame(spark, table.schema, [change]), deleted=col("value").isNull()
        )
        store.commit()

    stored_df = Store(out, [table]).read(table)
    assert {path.split("/")[-2] for path in stored_df.inputFiles()} == {
        "load-0",
        "merged-5",
    }
    assert_same_rows(stored_df.filter("key < 3"), [(1, 11), (2, 20)])
    assert stored_df.count() == 49_999


def test_late_sale_updates_features_for_its_day_and_next_seven(spark, out):
    daily_sales = [
        (1, 1, datetime(2024, 1, 1) + timedelta(days=day), 1) for day in [*range(30), 9]
    ]
    store = Store(out, FEATURE_TABLES)
    fact_rows = sales(*daily_sales)
    for snapshot in (fact_rows[:-1], fact_rows):
        update_daily_features(store, frame(spark, SALES_FACT, snapshot))
    changes_df = store.last_changes(STORED_FEATURES).select(
        "sale_date", "previous_sales", "sales", "change"
    )
    assert_same_rows(
        changes_df,
        [
            (date(2024, 1, day), 1, 2 if day == 10 else 1, "update")
            for day in range(10, 18)
        ],
    )


def test_merges_late_row_with_lower_line_number_and_rejects_missing_days(spark, out):
    store = Store(out, FEATURE_TABLES)
    fact_rows = sales(
        *[
            (1, 1, datetime(2024, 1, 1) + timedelta(days=day), 1)
            for day in [9, 4, *range(5, 30), *range(4)]
        ]
    )
    for snapshot in (fact_rows[2:-1], fact_rows):
        update_daily_features(store, frame(spark, SALES_FACT, snapshot))
    rebuilt_df = build_daily_training_table(frame(spark, SALES_FACT, fact_rows)).drop(
        "split"
    )
    assert_same_rows(
        store.read(STORED_FEATURES).select(*rebuilt_df.columns), rebuilt_df
    )
    with pytest.raises(DataError, match="lost days"):
        update_daily_features(store, frame(spark, SALES_FACT, fact_rows[3:]))


def test_single_shop_load_prunes_other_buckets(spark, out):
    store = Store(out, UPLOAD_TABLES)
    line = "1,bun,01-04-2024 09:30,morning,weekday"
    apply_uploads(
        store,
        frame(
            spark,
            TILL_FILES,
            [make_upload(shop, "a.csv", 1, line, shop=shop) for shop in range(6)],
        ),
    )
    target_bucket = (
        frame(spark, "shop_id bigint", [(1,)])
        .select(DAILY_ITEM_SALES.bucket())
        .first()[0]
    )
    other_files = {
        file: file.read_bytes()
        for file in Path(out.path).glob("*/load-0/bucket=*/*.parquet")
    }
    other_files = {
        file: data
        for file, data in other_files.items()
        if file.parent.name != f"bucket={target_bucket}"
    }
    assert len(other_files) >= 3

    # Deliberately corrupt the other buckets' files so the load fails if it reads any of them.
    for file in other_files:
        file.write_text("unreadable")
    apply_uploads(
        store,
        frame(spark, TILL_FILES, [make_upload(9, "a.csv", 2, line, line, shop=1)]),
    )
    for file, data in other_files.items():
        file.write_bytes(data)
    expected = [(shop, 2 if shop == 1 else 1) for shop in range(6)]
    assert_same_rows(store.read(DAILY_ITEM_SALES).select("shop_id", "sales"), expected)


def test_append_only_table_is_compacted_to_max_parts(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    table = Table("values", struct_of(value=INT))
    store = Store(out, [table])
    for value in (1, 1, 2, 3, 3, 4):
        store.write(table, frame(spark, table.schema, [(value,)]))
        store.commit()
    assert len({path.split("/")[-2] for path in store.read(table).inputFiles()}) <= 2
    assert_same_rows(store.read(table), list(zip((1, 1, 2, 3, 3, 4))))


def test_fact_restatement_matches_full_rebuild_after_failure_and_rerun(
    spark, sample_dir, out
):
    with inject_failure(enrichment, "restate_fact"), pytest.raises(
        RuntimeError, match=FAILURE_MESSAGE
    ):
        enrichment.sales_fact_restatement(spark, sample_dir, out.path)
    expected = run_sql(sample_dir, RESTATED_SALES)
    assert len(expected) > 0
    for _ in range(2):
        assert_same_rows(
            enrichment.sales_fact_restatement(spark, sample_dir, out.path), expected
        )
    store = Store(out / "stored_fact", FACT_TABLES)
    assert store.loads == 2
    assert_same_rows(
        store.read(STORED_FACT).select(*SALES_FACT.names),
        run_sql(sample_dir, REBUILT_FACT),
    )
