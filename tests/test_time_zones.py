"""Tests that wall-clock time differences are independent of the session time zone, including across DST gaps."""

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.datasets import sales, fact_to_till_lines, write_tables
from tillcast.plans import tills, weather

# Start times of the 2024 DST gaps in London and New York, keyed by shop or station number.
DST_GAP_TIMES = {1: datetime(2024, 3, 31, 1), 2: datetime(2024, 3, 10, 2)}


@pytest.fixture(autouse=True, params=["UTC", "Europe/London", "America/New_York"])
def zone(request, settings):
    settings({"spark.sql.session.timeZone": request.param})


def at(location_id: int, offset_minutes: float) -> datetime:
    return DST_GAP_TIMES[location_id] + timedelta(minutes=offset_minutes)


def test_weather_gaps_across_dst_transition(spark, tmp_path):
    hour_offsets = {
        "whole": (-1, 0, 1),
        "without": (-1, 1),
        "after": (0, 2),
        "before": (-3, 0),
    }
    readings = [
        {
            "station_id": f"{name}{location_id}",
            "obs_time": at(location_id, 60 * hour + 20),
        }
        for location_id in DST_GAP_TIMES
        for name, station_hours in hour_offsets.items()
        for hour in station_hours
    ]
    gaps = {"without": (0, 0), "after": (1, 1), "before": (-2, -1)}
    expected = [
        (
            f"{name}{location_id}",
            at(location_id, 60 * start),
            at(location_id, 60 * end),
            end - start + 1,
        )
        for location_id in DST_GAP_TIMES
        for name, (start, end) in gaps.items()
    ]
    assert_same_rows(
        weather.weather_gaps(spark, write_tables(tmp_path, weather_hourly=readings)),
        expected,
    )


def test_late_line_report_across_dst_transition(spark, tmp_path):
    lines = fact_to_till_lines(
        sales(
            *[
                (shop, 1, at(shop, minutes), 1)
                for shop in DST_GAP_TIMES
                for minutes in (70, 30, -5)
            ]
        )
    )
    report_df = tills.late_line_report(spark, write_tables(tmp_path, till_lines=lines))
    assert_same_rows(report_df, [(shop, 3, 2, 0, 75) for shop in DST_GAP_TIMES])
