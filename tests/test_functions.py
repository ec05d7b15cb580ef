"""Tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col
from pyspark.sql.types import ArrayType

from tests.compare import assert_same_rows
from tests.datasets import INVALID_TIMESTAMPS, frame
from tillcast.functions.clock import (
    calendar_features,
    floor_time,
    parse_day_first,
    week_start,
)
from tillcast.functions.geo import great_circle_km
from tillcast.functions.text import has_csv_fields, parse_json_object
from tillcast.functions.values import recode
from tillcast.operators.till_lines import DAY_TYPE_CODES
from tillcast.schemas import INT, struct_of


def assert_maps(spark, data_type, transform, cases: dict):
    df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    assert_same_rows(df.select("value", transform(col("value"))), list(cases.items()))


def test_parse_day_first_matches_strptime(spark):
    def try_strptime(text):
        try:
            return datetime.strptime(text, "%d-%m-%Y %H:%M")
        except ValueError:
            return None

    days = ["0", "1", "09", "29", "31", "32"]
    months = ["0", "2", "03", "4", "13"]
    combinations = product(
        days, months, ["0000", "1900", "2024"], ["1", "23", "24"], ["5", "35", "60"]
    )
    texts = ["{}-{}-{} {}:{}".format(*fields) for fields in combinations]
    assert_maps(
        spark, "string", parse_day_first, {text: try_strptime(text) for text in texts}
    )


def test_parse_day_first_returns_null_for_malformed_timestamps(spark):
    malformed = [
        "01-03-2024 10:00:00",
        "01-03-2024  10:00",
        "01-03-2024 10:00 ",
        "2024-03-01 10:00",
        "١-3-2024 1:00",
    ]
    assert_maps(
        spark,
        "string",
        parse_day_first,
        dict.fromkeys([*INVALID_TIMESTAMPS, *malformed]),
    )


@pytest.mark.parametrize("zone", ["Europe/London", "Asia/Kathmandu"])
def test_floor_time_ignores_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    cases = {
        datetime(2024, 3, 31, 1, 39, 59): datetime(2024, 3, 31, 1, 30),
        datetime(2023, 10, 29, 1, 40): datetime(2023, 10, 29, 1, 40),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 50),
    }
    assert_maps(
        spark, "timestamp_ntz", lambda timestamp: floor_time(timestamp, 10), cases
    )


def test_weeks_start_on_monday(spark):
    monday = date(2024, 2, 26)
    sunday = date(2024, 3, 3)
    assert_maps(spark, "date", week_start, {monday: monday, sunday: monday})
    expected_features = {monday: [0, 26, 2], sunday: [6, 3, 3]}
    assert_maps(
        spark,
        "date",
        lambda day: array(*calendar_features(day).values()),
        expected_features,
    )


def test_recode_requires_exact_day_type_match(spark):
    cases = {"weekday": 0, "weekend": 1, "Weekend": None, "": None, None: None}
    assert_maps(
        spark, "string", lambda day_type: recode(day_type, DAY_TYPE_CODES), cases
    )


def test_has_csv_fields_requires_field_count_and_balanced_quotes(spark):
    many_quotes = '"' + 'a""' * 50_000 + '",b'
    valid = [",", 'a,"b,c"', '"""",\\', many_quotes]
    malformed = ["a", "a,b,c", 'a,"b', 'a,"b""', '"a,b"']
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)}
    assert_maps(spark, "string", lambda line: has_csv_fields(line, 2), cases)


def test_parse_json_object_requires_single_well_formed_object(spark):
    valid = ["{}", ' {"data": [1], "more": {"closed": false}}\n', '{"data": null}']
    malformed = [
        None,
        "",
        "null",
        "3",
        "[{}]",
        "{'data': []}",
        '{"data": [1]',
        '{"data": [1',
        "{} x",
        "{},{}",
        "{}]}",
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)}
    schema = struct_of(data=ArrayType(INT))
    assert_maps(
        spark, "string", lambda text: parse_json_object(text, schema).isNotNull(), cases
    )


def test_great_circle_km_handles_antimeridian_and_antipodes(spark):
    pairs_df = frame(
        spark,
        "a double, b double, c double, d double",
        [(0, 179.5, 0, -179.5), (30, 10, -30, -170)],
    )
    distances_df = pairs_df.select(great_circle_km(*map(col, "abcd")))
    assert_same_rows(distances_df, [(111.194927,), (20015.086796,)], tolerance=1e-7)
