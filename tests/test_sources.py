"""Tests for input validation, CSV round trips and the shared folder. The malformed files are synthetic test data."""

import math
import os
import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from tests.datasets import EDGE_CASE_ITEM_NAMES, frame
from tillcast.errors import SchemaError
from tillcast.schemas import ITEM_DICTIONARY
from tillcast.sources.csv_files import read_csv, write_csv
from tillcast.sources.folders import Folder, materialize, get_shared_folder
from tillcast.sources.stages import StageTracker
from tillcast.sources.tables import read_table


@pytest.mark.parametrize(
    "breaks", ["\n\r", "\r", ""], ids=["both_breaks", "returns", "single_lines"]
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, out, breaks):
    rng, tokens = random.Random(0), [
        *' ,"\\\t#a',
        *breaks,
        "null",
        "NaN",
        "\0",
        "\ufeff",
        "\u2028",
        "\U0001f382",
    ]
    texts = [
        None,
        *EDGE_CASE_ITEM_NAMES,
        *["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2000)],
    ]
    df = frame(
        spark,
        "first string, id int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    assert_same_rows(write_csv(df, out), df)


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 20_000})
    for name, is_splittable in (("soup, big", True), ("soup,\nbig", False)):
        (tmp_path / "item_dictionary.csv").write_text(
            "item,item_id\n" + f'"{name}",1\n' * 5000
        )
        df = read_table(spark, str(tmp_path), "item_dictionary")
        assert (df.rdd.getNumPartitions() > 1) == is_splittable
        assert_same_rows(df, [(name, 1)] * 5000)


def test_csv_round_trip_preserves_numbers_and_timestamps(spark, out):
    df = frame(
        spark,
        "id bigint, value double, time timestamp_ntz, day date, flag boolean",
        [
            (
                2**63 - 1,
                0.1 + 0.2,
                datetime(2024, 3, 31, 1, 30),
                date(2024, 2, 29),
                True,
            ),
            (-1, 5e-324, datetime(2023, 10, 29, 1, 30, 5, 7), None, False),
            (0, math.nan, None, None, None),
            (1, -math.inf, None, None, None),
            (None, None, None, None, None),
        ],
    )
    assert_same_rows(write_csv(df, out), df)
    lines = next(Path(out.path).glob("*.csv")).read_text().splitlines()
    assert lines[0] == "id,value,time,day,flag"
    assert ",2024-03-31 01:30:00," in lines[1]


@pytest.mark.parametrize(
    "text",
    ["item,item_id\nbun,one\n", "item,item_id\nbun,1,2\n", "name,item_id\nbun,1\n"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "items.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(Folder(spark, str(tmp_path)), ITEM_DICTIONARY).collect()


def test_read_csv_infers_schema_when_omitted(spark, tmp_path):
    (tmp_path / "items.csv").write_text("item,price\nbun,1.5\n")
    assert_same_rows(read_csv(Folder(spark, str(tmp_path))), [("bun", 1.5)])


def test_read_table_accepts_csv_with_extra_and_reordered_columns(spark, tmp_path):
    (tmp_path / "item_dictionary.csv").write_bytes(
        b"item_id,note,item\r\n1,new,007 \r\n"
    )
    assert_same_rows(read_table(spark, str(tmp_path), "item_dictionary"), [("007 ", 1)])


def test_read_table_accepts_raw_upload_files(spark, tmp_path):
    for name, mtime in [
        ("shop_id=7/a.csv", 120),
        ("shop_id=7/b.csv", 60),
        ("shop_id=8/a.csv", 60),
    ]:
        file = tmp_path / "till_files" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"é {name}", encoding="utf-8")
        os.utime(file, (mtime, mtime))
    expected = [
        (7, "b.csv", datetime(1970, 1, 1, 0, 1), "é shop_id=7/b.csv"),
        (8, "a.csv", datetime(1970, 1, 1, 0, 1), "é shop_id=8/a.csv"),
        (7, "a.csv", datetime(1970, 1, 1, 0, 2), "é shop_id=7/a.csv"),
    ]
    assert_same_rows(
        read_table(spark, str(tmp_path), "till_files").drop("file_id"), expected
    )

    def read_file_ids() -> set[int]:
        return {
            row.file_id
            for row in read_table(spark, str(tmp_path), "till_files").collect()
        }

    original_ids = read_file_ids()
    (tmp_path / "till_files/shop_id=7/b.csv").write_text("corrected")
    assert (
        len(original_ids),
        len(original_ids & read_file_ids()),
        len(read_file_ids()),
    ) == (3, 2, 3)


def test_read_table_reports_missing_tables_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="item_dictionary"):
        read_table(spark, str(tmp_path), "item_dictionary")
    frame(spark, "item_id string", [("1",)]).write.parquet(
        str(tmp_path / "item_dictionary.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="item should be string but is absent; item_id should be bigint",
    ):
        read_table(spark, str(tmp_path), "item_dictionary")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(get_shared_folder(spark).path).name in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_publish_json_does_not_overwrite_existing_file(out):
    (out / "a.json").publish_json({"n": 1})
    with pytest.raises(FileExistsError):
        (out / "a.json").publish_json({"n": 2})
    assert ((out / "a.json").read_json(), out.count_published()) == ({"n": 1}, 1)


def test_stage_reruns_only_after_failure_or_input_change(out):
    stage_fn = Mock(side_effect=[RuntimeError("stopped"), 1, 2, 3])
    with pytest.raises(RuntimeError):
        StageTracker(out, "monday").run("count", stage_fn)
    assert [
        StageTracker(out, day).run("count", stage_fn)
        for day in ("monday", "monday", "tuesday", "monday")
    ] == [1, 1, 2, 3]
