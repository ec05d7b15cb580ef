"""Exact k-nearest-neighbour search from shops to stations, without a cross join.

Stations are indexed on a hierarchical grid that stores each cell's station count and 3D bounding box. The search
descends from coarse to fine cells using equi-joins. At each level it computes a radius guaranteed to contain enough
stations and prunes the cells entirely outside it. Clusters, sparse regions, the poles and the antimeridian need no
special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tillcast.functions.geo import great_circle_km, is_on_globe, unit_vector
from tillcast.operators.rows import top_n_per_key
from tillcast.sources.folders import materialize

# Level n divides 360 degrees into 4**n parts, so a cell has at most 16 children. Level 15 is a few centimetres wide.
_FINEST_LEVEL = 15

# The search starts at the finest level with at most this many non-empty cells, and stops once every cell has at most
# this many stations.
_FAN_OUT = 32

# Search distances are chord lengths on the unit sphere. The tolerance prevents rounding errors from pruning a tie.
_DIAMETER, _SLACK = 2.0, 1e-9

_POSITION, _AXES = ["lat", "lon"], ("x", "y", "z")


def rank_nearest_stations(shops: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest stations for each shop with valid coordinates.

    ``place`` is the rank by distance, with ties broken by the lower ``station_id``.
    """
    lat, lon = col("lat"), col("lon")
    shops = shops.filter(is_on_globe(lat, lon)).select("shop_id", *_POSITION)
    stations = stations.filter(is_on_globe(lat, lon)).select("station_id", *_POSITION)
    # Search once per distinct shop location. Among co-located stations, only the k lowest IDs can win the tie-break.
    sites = shops.select(_POSITION).distinct().withColumns(unit_vector(lat, lon))
    stations = top_n_per_key(stations, _POSITION, ["station_id"], k).drop("place")

    cells = materialize(_summarise_cells(stations))
    first_level, last_level = _get_search_levels(cells)
    start_cell_ids = [
        row.cell
        for row in cells.filter(col("level") == first_level).select("cell").collect()
    ]
    sites = _with_initial_radius(sites, cells, last_level, k)
    site_cells = sites.withColumn(
        "cell", explode(lit(start_cell_ids).cast("array<bigint>"))
    )
    for level in range(first_level, last_level + 1):
        level_cells = cells.filter(col("level") == level)
        join_key = "cell" if level == first_level else "parent"
        site_cells = _prune_cells(
            site_cells.withColumnRenamed("cell", join_key).join(level_cells, join_key),
            k,
        )

    station_cells = stations.select(
        "station_id",
        lat.alias("_lat"),
        lon.alias("_lon"),
        _cell_id(lit(last_level)).alias("cell"),
    )
    distance = great_circle_km(lat, lon, col("_lat"), col("_lon"))
    candidates = site_cells.join(station_cells, "cell").withColumn(
        "distance_km", distance
    )
    nearest = top_n_per_key(candidates, _POSITION, ["distance_km", "station_id"], k)
    return shops.join(nearest, _POSITION).select(
        "shop_id", "place", "station_id", "distance_km"
    )


def _cell_id(level: Column) -> Column:
    """Return the ID of the grid cell containing a row's coordinates at ``level``."""
    grid_size = F.pow(lit(4), level).cast("bigint")
    row = floor((col("lat") + 90) / 360 * grid_size)
    column = floor((col("lon") + 180) / 360 * grid_size)
    return row * (grid_size + 1) + column


def _summarise_cells(stations: DataFrame) -> DataFrame:
    level = col("level")
    return (
        stations.withColumns(unit_vector(col("lat"), col("lon")))
        .withColumn("level", explode(sequence(lit(1), lit(_FINEST_LEVEL))))
        .groupBy(
            "level", _cell_id(level).alias("cell"), _cell_id(level - 1).alias("parent")
        )
        .agg(
            count("*").alias("stations"),
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        )
    )


def _get_search_levels(cells: DataFrame) -> tuple[int, int]:
    level_stats = (
        cells.groupBy("level")
        .agg(count("*").alias("cells"), F.max("stations").alias("fullest"))
        .collect()
    )
    first_level = max(
        (row.level for row in level_stats if row.cells <= _FAN_OUT),
        default=_FINEST_LEVEL,
    )
    last_level = min(
        (row.level for row in level_stats if row.fullest <= _FAN_OUT),
        default=_FINEST_LEVEL,
    )
    return first_level, max(first_level, last_level)


def _with_initial_radius(
    sites: DataFrame, cells: DataFrame, last_level: int, k: int
) -> DataFrame:
    """Initialise ``_radius`` from each site's enclosing cells with at least ``k`` stations, to prune coarse levels."""
    site_cells = sites.withColumn("level", explode(sequence(lit(1), lit(last_level))))
    site_cells = site_cells.withColumn("cell", _cell_id(col("level")))
    joined = site_cells.join(
        cells.filter(col("stations") >= k), ["level", "cell"], "left"
    )
    upper_bound = when(col("stations").isNotNull(), _box_distances()["_farthest"])
    return joined.groupBy(*sites.columns).agg(
        least(F.min(upper_bound), lit(_DIAMETER)).alias("_radius")
    )


def _prune_cells(site_cells: DataFrame, k: int) -> DataFrame:
    """Keep the cells that may contain one of a site's ``k`` nearest stations, and tighten the site's ``_radius``."""
    within_radius = col("_closest") <= col("_radius") + _SLACK
    distance_window = Window.partitionBy(_POSITION).orderBy("_farthest")
    has_k_stations = (
        F.sum("stations").over(
            distance_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        >= k
    )
    site_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        site_cells.withColumns(_box_distances())
        .filter(within_radius)
        .withColumn("_bound", when(has_k_stations, col("_farthest")))
        .withColumn("_radius", least("_radius", F.min("_bound").over(site_window)))
        .filter(within_radius)
        .select(*_POSITION, *_AXES, "_radius", "cell")
    )


def _box_distances() -> dict[str, Column]:
    """Return the Euclidean distances from a site to the ``_closest`` and ``_farthest`` points of a bounding box."""
    min_dist_sq = max_dist_sq = lit(0.0)
    for axis in _AXES:
        below = col(f"low_{axis}") - col(axis)
        above = col(axis) - col(f"high_{axis}")
        min_dist_sq += F.pow(greatest(below, above, lit(0.0)), 2)
        max_dist_sq += F.pow(least(below, above), 2)
    return {"_closest": sqrt(min_dist_sq), "_farthest": sqrt(max_dist_sq)}
