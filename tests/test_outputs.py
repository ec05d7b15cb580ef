"""Tests for job side outputs and strict modes."""

import csv
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tests.datasets import make_api_response, write_tables
from tillcast.plans import weather
from tillcast.sources.csv_files import read_csv


def written(out, name):
    return out.spark.read.parquet((out / f"{name}.parquet").path)


def read_csv_rows(folder) -> list[dict]:
    """Read the rows of a CSV directory in file order using Python's csv module, independently of Spark."""
    rows = []
    for part_file in sorted(Path(folder.path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_weather_backfill_writes_partitioned_and_merged_output(spark, sample_dir, out):
    weather_df = weather.weather_backfill(spark, sample_dir, out.path)
    assert_same_rows(
        read_csv(out / "weather_backfill.csv", weather_df.schema), weather_df
    )
    chunk_counts = to_sorted_rows(weather_df.groupBy("station_id", "chunk_no").count())
    assert len(list(Path(out.path).glob("weather_chunks/*/*/*.csv"))) == len(
        chunk_counts
    )
    for station, chunk, count in chunk_counts:
        rows = read_csv_rows(
            out / f"weather_chunks/station_id={station}/chunk_no={chunk}"
        )
        assert [int(row["record_no"]) for row in rows] == list(range(1, count + 1))


def test_weather_backfill_writes_only_quarantine_when_no_records(spark, tmp_path, out):
    chunk = {"station_id": "s", "chunk_no": 1}
    responses = [
        make_api_response(1, "hourly", {}, **chunk),
        make_api_response(2, "hourly", "{", **chunk),
        make_api_response(3, "hourly", {}, 503, **chunk),
    ]
    assert weather.weather_backfill(
        spark, write_tables(tmp_path, responses=responses), out.path, strict=True
    ).isEmpty()
    assert [path.name for path in Path(out.path).iterdir()] == ["quarantine"]
    quarantined_df = written(out, "quarantine/weather_replies").select(
        "response_id", "body", "fault"
    )
    assert_same_rows(quarantined_df, [(2, "{", "malformed"), (3, "{}", "failed")])
