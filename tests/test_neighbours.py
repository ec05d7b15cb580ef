"""Tests that the grid-based nearest-station search matches a brute-force comparison of all shop-station pairs."""

import random

from tests.compare import assert_same_rows, run_sql
from tests.datasets import write_tables
from tillcast.plans.weather import nearest_stations
from tillcast.plans.weather_sql import NEAREST_STATIONS


def random_positions(rng: random.Random, count: int) -> list[dict]:
    """Generate a mix of worldwide, tightly clustered, duplicate, antimeridian and near-polar coordinates."""
    samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(50, 0.01), rng.gauss(0, 0.01)),
        lambda: (-20.0, 30.0),
        lambda: (
            rng.uniform(0, 2),
            rng.choice([-1, 1]) * rng.choice([180, rng.uniform(179, 180)]),
        ),
        lambda: (rng.uniform(89, 90), rng.uniform(-180, 180)),
    ]
    return [
        dict(zip(("lat", "lon"), rng.choice(samplers)(), strict=True))
        for _ in range(count)
    ]


def test_handles_clusters_duplicate_coordinates_poles_and_antimeridian(spark, tmp_path):
    rng = random.Random(0)
    data_dir = write_tables(
        tmp_path,
        shops=[
            {"shop_id": n, **position}
            for n, position in enumerate(random_positions(rng, 500))
        ],
        stations=[
            {"station_id": str(n), **position}
            for n, position in enumerate(random_positions(rng, 1500))
        ],
    )
    assert_same_rows(
        nearest_stations(spark, data_dir), run_sql(data_dir, NEAREST_STATIONS)
    )


def test_finds_stations_near_antipode(spark, tmp_path):
    stations = [
        {"station_id": str(n), "lat": 50 + n / 1000, "lon": 10 + n % 7 / 100}
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path, shops=[{"shop_id": 1, "lat": -49.0, "lon": -171.0}], stations=stations
    )
    assert_same_rows(
        nearest_stations(spark, data_dir), run_sql(data_dir, NEAREST_STATIONS)
    )
