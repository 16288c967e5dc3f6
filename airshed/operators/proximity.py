"""Exact proximity searches using equi-joins on grid cells, including in dense station clusters."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from airshed.functions.geo import (
    GRID_STEP,
    KM_PER_DEGREE,
    radius_to_degrees,
    distance_km,
)
from airshed.operators.skew import top_n_per_group, join_skewed_aggregate
from airshed.schemas import POINT_COLUMNS
from airshed.sources.scratch import materialize, stored

CELL_COLUMNS = ("cell_row", "cell_col")

# Upper bound on the distance between two points in a one-degree cell.
DIAGONAL_KM = math.sqrt(2) * KM_PER_DEGREE
# A 25 km cell halved this many times is under a metre wide, the precision of reported distances.
_FINEST_LEVEL = 15
# Number of stations per cell compared with a location before the cell is subdivided 4x4.
_PROBES = 64
# After this many splits, points in a cell are indistinguishable at double precision.
_DEEPEST_SPLIT = 18

_LEVEL_CELL_KEY = ["level", *CELL_COLUMNS]
_NEIGHBOUR_ALIASES = {"uid": "neighbour_uid", "lat": "to_lat", "lon": "to_lon"}
_NEIGHBOUR_SORT_KEY = ("distance_m", "neighbour_uid")


def with_cell(df: DataFrame, size: Column) -> DataFrame:
    """Add the indices of the grid cell, ``size`` degrees wide, containing each row's position."""
    return df.withColumns(
        {
            name: floor(col(axis) / size)
            for name, axis in zip(CELL_COLUMNS, POINT_COLUMNS)
        }
    )


def explode_child_cells(df: DataFrame, *index_columns: str) -> DataFrame:
    """Explode each row into its two child cells along each of ``index_columns``."""
    for name in index_columns:
        df = df.withColumn(name, explode(array(col(name) * 2, col(name) * 2 + 1)))
    return df


def explode_cells_within_radius(
    df: DataFrame, size: Column, radius_km: Column
) -> DataFrame:
    """Explode each row to every grid cell that could contain a point within ``radius_km`` of it."""
    for name, axis, radius_deg in zip(
        CELL_COLUMNS, POINT_COLUMNS, radius_to_degrees("lat", radius_km)
    ):
        first, last = (
            floor((col(axis) + offset) / size) for offset in (-radius_deg, radius_deg)
        )
        df = df.withColumn(name, explode(sequence(first, last)))
    return df


def explode_grid_points_within_radius(df: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row to every grid point in range, adding ``grid_lat``, ``grid_lon``, ``km``."""
    for axis, radius_deg in zip(
        POINT_COLUMNS, radius_to_degrees("lat", lit(radius_km))
    ):
        first = ceil((col(axis) - radius_deg) / GRID_STEP)
        last = floor((col(axis) + radius_deg) / GRID_STEP)
        df = df.withColumn("line", explode(sequence(first, greatest(first, last))))
        df = df.withColumn(f"grid_{axis}", col("line") * GRID_STEP).drop("line")
    with_distance = df.withColumn(
        "km", distance_km(*POINT_COLUMNS, "grid_lat", "grid_lon")
    )
    return with_distance.filter(col("km") <= radius_km)


def nearest_stations(
    positions: DataFrame, count: int = 3, within_m: int = 25_000
) -> DataFrame:
    """Find each station's exact ``count`` nearest neighbours, ordered by whole metres, then uid.

    Each location's search radius is the diagonal of the smallest enclosing cell with enough
    stations. It ranges from metres in dense areas to ``within_m`` in sparse ones, so the number of
    candidate pairs grows linearly rather than quadratically with the number of stations.
    """
    positions = materialize(positions)
    # Ties are broken by lowest uid, so only the first few co-located stations can be selected.
    eligible = top_n_per_group(positions, POINT_COLUMNS, ["uid"], count + 1)

    size = within_m / 1000 / KM_PER_DEGREE / F.pow(lit(2.0), "level")
    levels = explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    cells = with_cell(eligible.withColumn("level", levels), size)
    cell_key = _LEVEL_CELL_KEY
    sparse_cells = (
        top_n_per_group(cells, cell_key, ["uid"], count + 1)
        .withColumn("stations", F.count("*").over(Window.partitionBy(cell_key)))
        .filter(col("stations") <= count)
    )
    locations = (
        sparse_cells.select(
            *POINT_COLUMNS, greatest(col("level") - 1, lit(0)).alias("level")
        )
        .union(positions.select(*POINT_COLUMNS, lit(_FINEST_LEVEL)))
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("level").alias("level"))
    )

    # Pad the radius by a metre to include stations that tie with the last neighbour after rounding.
    radius_km = least(size * DIAGONAL_KM, lit(within_m / 1000)) + 0.001
    pairs = explode_cells_within_radius(locations, size, radius_km)
    nearest = (
        _find_nearest_in_cells(pairs, cells, size, count + 1, within_m)
        .filter(col("distance_m") <= within_m)
        .groupBy(*POINT_COLUMNS)
        .agg(sort_array(collect_list(struct(*_NEIGHBOUR_SORT_KEY))).alias("nearest"))
    )
    excluding_self = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_uid"] != col("uid")
    )
    return (
        join_skewed_aggregate(positions, nearest, POINT_COLUMNS)
        .select("uid", posexplode(F.slice(excluding_self, 1, count)))
        .selectExpr("uid", "pos + 1 AS position", "col.neighbour_uid", "col.distance_m")
    )


def _find_nearest_in_cells(
    pairs: DataFrame, stations: DataFrame, size: Column, wanted: int, within_m: int
) -> DataFrame:
    """Find each location's ``wanted`` nearest ``stations`` in the cells it is paired with.

    Only the lowest uids in each cell are probed. The remaining stations can outrank them only by
    being a whole metre closer, which co-located stations can't be. Cells that could still contain
    a closer station are subdivided.
    """
    probe_limit = max(_PROBES, wanted + 1)
    nearest = None
    rank = row_number().over(Window.partitionBy(_LEVEL_CELL_KEY).orderBy("uid"))
    km = distance_km(*POINT_COLUMNS, "to_lat", "to_lon")
    # Lower bound on the distance to a cell's unprobed stations, set only on its last probe.
    lower_bound_m = when(
        col("rank") == probe_limit, _km_to_metres(km - size * DIAGONAL_KM * (1 + 1e-9))
    )
    for _ in range(_DEEPEST_SPLIT):
        probes = stations.withColumn("rank", rank).filter(col("rank") <= probe_limit)
        distances = pairs.join(
            probes.withColumnsRenamed(_NEIGHBOUR_ALIASES), _LEVEL_CELL_KEY
        ).withColumns({"distance_m": _km_to_metres(km), "rest_m": lower_bound_m})
        distances = stored(distances.drop("to_lat", "to_lon", "rank"))
        candidates = distances.select(*POINT_COLUMNS, *_NEIGHBOUR_SORT_KEY)
        candidates = (
            candidates if nearest is None else candidates.union(nearest).distinct()
        )
        nearest = stored(
            top_n_per_group(candidates, POINT_COLUMNS, _NEIGHBOUR_SORT_KEY, wanted)
        )

        upper_bounds = nearest.groupBy(*POINT_COLUMNS).agg(
            F.max(struct(*_NEIGHBOUR_SORT_KEY)).alias("to_beat")
        )
        dense_cells = distances.filter(col("rest_m") <= within_m).join(
            upper_bounds, list(POINT_COLUMNS)
        )
        unresolved = dense_cells.filter(
            struct("rest_m", "neighbour_uid") < col("to_beat")
        )
        unresolved = unresolved.select(*POINT_COLUMNS, *_LEVEL_CELL_KEY)
        if unresolved.isEmpty():
            return nearest
        next_level = {"level": col("level") + 2}
        stations = stations.join(
            unresolved.select(_LEVEL_CELL_KEY).distinct(), _LEVEL_CELL_KEY
        )
        stations = stored(with_cell(stations.withColumns(next_level), size))
        pairs = explode_child_cells(
            unresolved, *CELL_COLUMNS, *CELL_COLUMNS
        ).withColumns(next_level)
    raise ValueError(
        "Some stations are too close together to tell which of them is nearer."
    )


def _km_to_metres(km: Column) -> Column:
    return greatest(floor(km * 1000 + 0.5), lit(0))
