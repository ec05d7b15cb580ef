"""Tests for the end-to-end jobs on raw till lines, and for CLI and README coverage of every job."""

import os
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

import tillcast
from tests.compare import assert_same_rows
from tests.datasets import sales, fact_to_till_lines, write_tables
from tillcast import cli
from tillcast.plans import end_to_end
from tillcast.plans.end_to_end_sql import FACT_FROM_LANDED_INPUT, TRAINING_TABLE_SIZES
from tillcast.plans.enrichment_sql import (
    EXTENDED_DICTIONARY,
    FACT_BY_SAVED_DICTIONARY,
    NUMBERED_ITEMS,
    SALES_FACT,
)
from tillcast.plans.features_sql import DAILY_TRAINING_TABLE, NEXT_DAY_ROWS


def test_forecasts_are_null_with_insufficient_training_data(spark, tmp_path):
    lines = fact_to_till_lines(
        sales(*[(1, 0, datetime(2024, 1, day), 2) for day in range(1, 15)])
    )
    data_dir = write_tables(
        tmp_path, till_lines=lines, shops=[], weather_hourly=[], holidays=[]
    )
    assert_same_rows(
        end_to_end.raw_to_daily_forecast(spark, data_dir),
        [(1, "jam", 1, date(2024, 1, 15), 2, None)],
    )


def test_every_job_has_cli_help(capsys):
    for args in [[], *[[name] for name in cli.find_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--max-rounds" in capsys.readouterr().out


def test_readme_documents_every_job():
    readme = (Path(tillcast.__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.find_jobs() if f"| `{name}` |" not in readme] == []
