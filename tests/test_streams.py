"""Tests that streams resume without dropping or duplicating rows, regardless of arrival order."""

import os
import random
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from tests.compare import assert_same_rows
from tests.datasets import HEADER, sales, fact_to_till_lines, write_tables
from tillcast.errors import DataError
from tillcast.streaming import sales as sales_streams


def append_till_lines(
    data_dir, new_lines: list[dict], existing_lines: list[dict], in_one_file: bool
) -> str:
    """Append till lines to a table by rewriting its single file or adding a part file to its directory."""
    if in_one_file:
        return write_tables(data_dir, till_lines=existing_lines + new_lines)
    staging_file = Path(
        write_tables(data_dir.with_name("draft"), till_lines=new_lines),
        "till_lines.parquet",
    )
    (data_dir / "till_lines.parquet").mkdir(parents=True, exist_ok=True)
    (data_dir / f"till_lines.parquet/{len(existing_lines)}.parquet").write_bytes(
        staging_file.read_bytes()
    )
    return str(data_dir)


@pytest.mark.parametrize("in_one_file", [True, False], ids=["one_file", "many_files"])
def test_counts_late_arriving_line_with_lower_line_number(
    spark, tmp_path, out, in_one_file
):
    (line,) = fact_to_till_lines(sales((1, 1, datetime(2024, 1, 1, 9), 1)))
    initial_lines, late_lines = (
        [{**line, "line_no": line_no} for line_no in batch]
        for batch in ([10, 20, 30], [15, 40])
    )
    for new_lines, existing_lines in (
        (initial_lines, []),
        (late_lines, initial_lines),
        ([], initial_lines + late_lines),
    ):
        data_dir = append_till_lines(
            tmp_path / "data", new_lines, existing_lines, in_one_file
        )
        bins_df = sales_streams.stream_ten_minute_sales(
            spark, data_dir, out.path, batches=2
        )
        assert_same_rows(
            bins_df, [(1, datetime(2024, 1, 1, 9), len(existing_lines + new_lines))]
        )


def test_rejects_rewritten_source_directory(spark, tmp_path, out):
    lines = fact_to_till_lines(sales((1, 1, datetime(2024, 1, 1, 9), 9)))
    sales_streams.stream_ten_minute_sales(
        spark, append_till_lines(tmp_path / "data", lines[:1], [], False), out.path
    )
    with pytest.raises(DataError, match="rewritten"):
        sales_streams.stream_ten_minute_sales(
            spark, append_till_lines(tmp_path / "data", lines, [], False), out.path
        )


def test_overwritten_upload_replaces_its_previous_rows(spark, tmp_path, out):
    upload_dir = tmp_path / "till_files/shop_id=1"
    upload_dir.mkdir(parents=True)
    for minute, uploads in enumerate([{"bun": 1, "tea": 2}, {"bun": 5}], 1):
        for item, units in uploads.items():
            (upload_dir / f"{item}.csv").write_text(
                "\n".join([HEADER, *[f"1,{item},01-04-2024 09:30,,"] * units])
            )
            os.utime(upload_dir / f"{item}.csv", (0, 60 * minute))
        result_df = sales_streams.stream_daily_item_sales(
            spark, str(tmp_path), out.path, batches=1
        )
    assert_same_rows(result_df.select("item", "sales"), [("bun", 5), ("tea", 2)])
