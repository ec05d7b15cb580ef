"""Small test datasets. All names, API responses and malformed text are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.models.kernels.trees import serialize_tree
from tillcast.operators.daily_features import DAILY_FEATURES
from tillcast.schemas import FACT_MEASURES, INPUT_TABLES, WEATHER_MEASURES
from tillcast.session import create_small_dataframe

HEADER = "Transaction,Item,date_time,period_day,weekday_weekend"
EDGE_CASE_ITEM_NAMES = [
    "jam",
    "jam ",
    " jam",
    "Jam",
    "café",
    "cafe\u0301",
    'a 9" flan',
    "soup, big",
    "a\\b",
    "N/A",
    "007",
    "",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "31-02-2024 10:00",
    "01-03-2024 24:00",
    " 01-03-2024 10:00",
    "1-3-2024 10:00\n",
    "1-3-24 1:00",
]


def frame(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(spark, _as_dicts(struct, rows), struct)


def write_tables(folder: Path, **tables: list) -> str:
    """Write the named input tables as Parquet and return the data directory."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = INPUT_TABLES[name]
        table = pa.Table.from_pylist(_as_dicts(schema, rows), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sales(*lines: tuple) -> list[dict]:
    """Expand (shop, item, time, units) tuples into one complete fact row per unit, numbered in input order."""
    defaults = {
        "weekday_weekend": 0,
        "is_holiday": 0,
        **dict.fromkeys(FACT_MEASURES, 1.0),
    }
    units = [
        (shop, item, time) for shop, item, time, count in lines for _ in range(count)
    ]
    return [
        {
            "line_no": n,
            "transaction_id": n // 3,
            "shop_id": shop,
            "item_id": item,
            "date_time": time,
            **defaults,
        }
        for n, (shop, item, time) in enumerate(units)
    ]


def fact_to_till_lines(fact_rows: list[dict]) -> list[dict]:
    """Convert fact rows back to raw till lines."""
    return [
        {
            "line_no": row["line_no"],
            "shop_id": row["shop_id"],
            "transaction_no": row["transaction_id"],
            "item": (
                None
                if row["item_id"] is None
                else EDGE_CASE_ITEM_NAMES[row["item_id"] % len(EDGE_CASE_ITEM_NAMES)]
            ),
            "date_time": row["date_time"]
            and row["date_time"].strftime("%d-%m-%Y %H:%M"),
            "period_day": "morning",
            "weekday_weekend": "weekday",
        }
        for row in fact_rows
    ]


def make_api_response(
    response_id: int,
    endpoint: str,
    body,
    status: int = 200,
    hour: int = 0,
    **request_params,
) -> dict:
    """Build a raw API response row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    response_fields = {
        "fetched_at": datetime(2024, 5, 1, hour),
        "status_code": status,
        "body": text,
    }
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        **response_fields,
        **request_params,
    }


def make_upload(
    file_id: int, name: str, hour: int, *lines: str, shop: int = 1
) -> tuple:
    """Build an upload row for a well-formed till file."""
    return file_id, shop, name, datetime(2024, 5, 1, hour), "\n".join([HEADER, *lines])


def random_trees(count: int, depth: int, seed: int = 0) -> list[dict]:
    """Generate unbalanced trees over the daily features. Thresholds are integers so that rows hit them exactly."""
    rng = random.Random(seed)

    def build_node(levels: int):
        if not levels or rng.random() < 0.1:
            return rng.uniform(-0.5, 1.5)
        return (
            rng.randrange(len(DAILY_FEATURES)),
            rng.randrange(8),
            build_node(levels - 1),
            build_node(levels - 1),
        )

    return [
        serialize_tree(10 * i, build_node(depth), DAILY_FEATURES)
        for i in range(count, 0, -1)
    ]


def make_learnable_tables() -> dict[str, list]:
    """Generate learnable sales with shop-item baselines, weekly seasonality, warm-day uplift, noise and bad rows."""
    rng, lines, warm_days = random.Random(1), [], set()
    for day in range(100):
        opening_time = datetime(2023, 1, 2, 9) + timedelta(days=day)
        if rng.random() < 0.4:
            warm_days.add(opening_time.date())
        for shop in (1, 2, 3, 4):
            for item in (1, 2, 3):
                demand = (
                    shop * item
                    + 4 * (opening_time.weekday() >= 5)
                    + 4 * (opening_time.date() in warm_days)
                )
                units = demand + rng.randrange(2)
                lines += [
                    (shop, item, opening_time + timedelta(minutes=10 * (unit % 4)), 1)
                    for unit in range(units)
                ]
    fact_rows = [
        {**row, "temp_c": 25.0 if row["date_time"].date() in warm_days else 5.0}
        for row in sales(*lines)
    ]
    defects = [
        {"date_time": None},
        {"item_id": None},
        {"item_id": None, "temp_c": math.nan, "transaction_id": None},
    ]
    return {
        "sales_history": fact_rows
        + [
            {**fact_rows[-n], "line_no": 2**40 + n, **defect}
            for n, defect in enumerate(defects, 1)
        ]
    }


def _as_dicts(schema: StructType, rows) -> list[dict]:
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]


def _edge_case_fact(rng: random.Random) -> list[dict]:
    lines = [
        (1, 0, datetime(2024, 3, 31, 1, 35), 900),
        (2**40, 7, datetime(2024, 3, 1), 1),
    ]
    lines += [(2**40, 7, datetime(2024, 3, day, 23, 59), 1) for day in (12, 19, 22)]
    for _ in range(1300):
        minute = rng.choice([0, 90, 540, 600, 1410]) + rng.randrange(30)
        time = datetime(2024, 2, 25) + timedelta(days=rng.randrange(40), minutes=minute)
        item = rng.choice([0, 0, 0, 2, 2, 5, rng.randrange(22)])
        lines.append(
            (rng.choice([1, 1, 1, 2, 3, 9]), item, time, rng.choice([1, 1, 2]))
        )
    fact_rows = sales(
        *sorted(
            lines, key=lambda line: line[2] + timedelta(days=rng.choice([0] * 9 + [6]))
        )
    )
    for row in fact_rows:
        row.update(
            line_no=2**33 + 7 * row["line_no"], temp_c=float(row["date_time"].day % 7)
        )
    for column in (
        "date_time",
        "item_id",
        "transaction_id",
        "weekday_weekend",
        "temp_c",
        "pres",
    ):
        for row in rng.sample(fact_rows, 20):
            row[column] = (
                rng.choice([None, math.nan]) if column in FACT_MEASURES else None
            )
    return rng.sample(fact_rows, len(fact_rows))


def _edge_case_weather(rng: random.Random) -> list[dict]:
    def make_reading(station: str, time: datetime) -> dict:
        values = [None, math.nan, *map(float, range(6))]
        return {
            "station_id": station,
            "obs_time": time,
            **{name: rng.choice(values) for name in WEATHER_MEASURES},
        }

    times = [
        datetime(2024, 2, 27) + timedelta(hours=hour, minutes=rng.choice([0, 0, 20]))
        for hour in range(700)
    ]
    readings = [
        make_reading(station, time)
        for station in ("01", "1")
        for time in rng.choices(times, k=600)
    ]
    return [
        *readings,
        *readings[:20],
        *[make_reading("01", datetime(2024, 4, 1, 9)) for _ in range(2)],
    ]


def _edge_case_uploads() -> list[tuple]:
    valid_line = "1,bun,01-04-2024 09:30,morning,weekday"
    lines = [
        '"2","soup, ""big"" ",31-3-2024 1:35,"",Weekend',
        ",\\,01-04-2024 10:00,,",
        "3,,01-04-2024 10:00,morning,weekday",
        "",
        HEADER,
        " ",
        "4,bun,01-04-2024 10:00",
        f"{valid_line},extra",
        f"{'9' * 18}{valid_line}",
        f"-{valid_line}",
        "5,bun,31-04-2024 10:00,morning,weekday",
        f'6,"{"long, " * 2000}",01-04-2024 10:00,morning,weekday',
        *[valid_line] * 1200,
        '7,bun,01-04-2024 10:00,morning,"week',
    ]
    return [
        make_upload(
            1,
            "a.csv",
            1,
            valid_line,
            "2,tea,01-04-2024 18:00,evening,weekday",
            "2,bun,01-04-2024 18:00,evening,weekday",
        ),
        make_upload(2, "b.csv", 5, valid_line, shop=2),
        make_upload(3, "c.csv", 1, valid_line, shop=2),
        (4, 1, "A.csv", datetime(2024, 5, 1), "\ufeff" + "\r\n".join([HEADER, *lines])),
        make_upload(5, "b.csv", 4, valid_line, valid_line, shop=2),
        (6, 3, "d.csv", datetime(2024, 5, 1), ""),
        make_upload(7, "a.csv", 1, valid_line, ""),
        (8, 2, "c.csv", datetime(2024, 5, 2), None),
        (9, 3, "e.csv", datetime(2024, 5, 1), f"\n{valid_line}"),
    ]


def _edge_case_responses() -> list[dict]:
    obs_9am = {"time": "2024-04-01 09:00:00", "temp": 4, "extra": [1]}
    obs_10am = {"time": "2024-04-01 10:00:00", "prcp": 0.5}
    obs_dst_gap = {"time": "2024-03-31 01:00:00", "temp": None, "pres": 999.5}
    holiday = {
        "title": 'Fair’s "Day", ',
        "date": "2024-04-01",
        "notes": "",
        "bunting": True,
    }
    two_stations = {"data": [{"id": "1", "name": {"en": "Cape"}}, {"id": "01"}]}
    first_chunk = {"station_id": "01", "chunk_no": 1}
    second_chunk = {"station_id": "01", "chunk_no": 2}
    return [
        make_api_response(
            1,
            "hourly",
            {"data": [obs_9am, obs_9am, {**obs_9am, "temp": 5.5}, {}, obs_dst_gap]},
            hour=3,
            **first_chunk,
        ),
        make_api_response(2, "hourly", {"data": [obs_10am]}, hour=2, **first_chunk),
        make_api_response(
            3, "hourly", {"data": [obs_10am]}, status=500, hour=4, **first_chunk
        ),
        make_api_response(
            4,
            "hourly",
            {"data": [{**obs_10am, "prcp": 1}, {**obs_10am, "prcp": 2}]},
            hour=2,
            **second_chunk,
        ),
        make_api_response(5, "hourly", {"data": None}, hour=2, **second_chunk),
        make_api_response(
            6,
            "hourly",
            json.dumps({"data": [obs_9am]})[:-1],
            station_id="01",
            chunk_no=3,
        ),
        make_api_response(7, "hourly", {"data": [obs_9am]}, station_id="1"),
        make_api_response(8, "hourly", {"data": [obs_9am]}),
        make_api_response(9, "hourly", None),
        make_api_response(10, "hourly", "[{}]"),
        make_api_response(11, "hourly", "{} {}", station_id="B", chunk_no=1),
        make_api_response(12, "nearby", two_stations, shop_id=1),
        make_api_response(13, "nearby", "<html>", hour=1, shop_id=1),
        make_api_response(14, "nearby", two_stations, shop_id=2),
        make_api_response(15, "nearby", {}, shop_id=2),
        make_api_response(16, "nearby", two_stations, status=429, shop_id=3),
        make_api_response(17, "nearby", two_stations, shop_id=77),
        make_api_response(
            18,
            "calendar",
            {"scotland": {"events": [holiday, holiday, {"title": "Soon"}]}, "issue": 2},
            hour=2,
        ),
        make_api_response(19, "calendar", {"scotland": {"events": []}}, hour=1),
        make_api_response(20, "calendar", '{"scotland": {"events": []}', hour=3),
    ]
