"""Neighbourhood analysis on the quarter-degree grid: outliers, regions, plumes and gaps.

A single time step has at most about a million grid points worldwide, regardless of the lake's size.
Data is partitioned by time and then by tile, so the input to each task is bounded.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    when,
)

from airshed.functions.aqi import UNHEALTHY
from airshed.functions.clock import hour_start
from airshed.functions.columns import ColumnOrName, as_column
from airshed.functions.geo import GRID_STEP
from airshed.operators.components import (
    label_connected_components,
    find_component_roots,
    relabel,
)
from airshed.operators.readings import get_hourly_pm25
from airshed.operators.series import lower_median
from airshed.operators.skew import spread
from airshed.schemas import POINT_COLUMNS
from airshed.sources.scratch import materialize

# A cell is a grid point at one time step, bit-packed into an integer ID that sorts by time, latitude
# and longitude. Adding a stride gives the adjacent cell in that direction.
EAST_STRIDE = 1
NORTH_STRIDE = 1 << 12
TIME_STRIDE = 1 << 24
_CENTRE = NORTH_STRIDE // 2

# A tile spans 64 time steps of 128 by 128 points. Its cell IDs differ only in these bits.
_TILE_OFFSET_MASK = 63 * TIME_STRIDE + 127 * NORTH_STRIDE + 127 * EAST_STRIDE
_STRIP_ROWS = 16

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filter_on_grid(df: DataFrame) -> DataFrame:
    """Keep rows whose coordinates fall exactly on the global grid."""
    return df.filter(
        f"lat % {GRID_STEP} = 0 AND lon % {GRID_STEP} = 0 AND abs(lat) <= 90 AND abs(lon) <= 360"
    )


def encode_cell(time_step: ColumnOrName) -> Column:
    """Encode a row's grid point and a time step as a cell ID."""
    row, column = (
        (col(name) / GRID_STEP).cast("bigint") + _CENTRE for name in POINT_COLUMNS
    )
    return as_column(time_step) * TIME_STRIDE + row * NORTH_STRIDE + column


def cell_step(cell: ColumnOrName) -> Column:
    """Extract the time step from a cell ID."""
    return shiftright(cell, TIME_STRIDE.bit_length() - 1)


def cell_point(cell: ColumnOrName, prefix: str = "") -> tuple[Column, Column]:
    """Decode a cell ID into the coordinate columns ``<prefix>lat`` and ``<prefix>lon``."""
    row = shiftright(cell, NORTH_STRIDE.bit_length() - 1).bitwiseAND(NORTH_STRIDE - 1)
    column = as_column(cell).bitwiseAND(NORTH_STRIDE - 1)
    lat, lon = ((index - _CENTRE) * GRID_STEP for index in (row, column))
    return lat.alias(f"{prefix}lat"), lon.alias(f"{prefix}lon")


def find_cells(cells: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``cells`` array, or -1 if not found."""
    indices = np.searchsorted(cells, targets).clip(max=len(cells) - 1)
    return np.where(cells[indices] == targets, indices, -1)


def label_cells(cells: DataFrame, neighbour_offsets: Sequence[int]) -> DataFrame:
    """Add a connected component ``label``, with adjacency defined by ``neighbour_offsets``.

    Each tile is labelled locally, including a halo of cells replicated from adjacent tiles. Labels
    that share a halo cell are then merged, using a much smaller graph than the full cell graph.
    """

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell").drop_columns("tile")
        ids = tile["cell"].to_numpy()
        neighbours = find_cells(ids, ids[:, None] + np.array(neighbour_offsets))
        roots = find_component_roots(
            len(ids), np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
        )
        return tile.append_column("label", pa.array(ids[roots]))

    tiles = [
        (col("cell") - offset).bitwiseAND(~_TILE_OFFSET_MASK)
        for offset in (0, *neighbour_offsets)
    ]
    replicated = cells.withColumn("tiles", array_distinct(array(*tiles))).select(
        *cells.columns,
        (size("tiles") > 1).alias("shared"),
        posexplode("tiles").alias("copy", "tile"),
    )
    schema = (
        replicated.drop("tile").withColumn("label", col("cell")).schema.toNullable()
    )
    labelled = materialize(replicated.groupBy("tile").applyInArrow(label_tile, schema))
    boundary_edges = (
        labelled.filter("shared")
        .groupBy("cell")
        .agg(collect_set("label").alias("labels"))
        .select(array_min("labels").alias("src"), explode("labels").alias("dst"))
    )
    original_cells = labelled.filter("copy = 0").select(*cells.columns, "label")
    return relabel(original_cells, "label", label_connected_components(boundary_edges))


def hotspot_regions(
    readings: DataFrame, threshold: float = UNHEALTHY.low, min_hours: int = 3
) -> DataFrame:
    """Assign each day's polluted grid points to connected regions.

    Adjacency includes diagonals. A region is identified by its minimum (lat, lon) point.
    """
    hotspot_cells = (
        get_hourly_pm25(filter_on_grid(readings))
        .filter(col("pm2_5") >= threshold)
        .groupBy(encode_cell(floor(col("epoch_hour") / 24)).alias("cell"))
        .count()
        .filter(col("count") >= min_hours)
        .select("cell")
    )
    region_window = Window.partitionBy("label")
    return (
        label_cells(
            hotspot_cells,
            (
                EAST_STRIDE,
                NORTH_STRIDE - EAST_STRIDE,
                NORTH_STRIDE,
                NORTH_STRIDE + EAST_STRIDE,
            ),
        )
        .withColumns(
            {
                "least": F.min("cell").over(region_window),
                "size": count("*").over(region_window),
            }
        )
        .select(
            date_from_unix_date(cell_step("cell").cast("int")).alias("date"),
            *cell_point("cell"),
            *cell_point("least", "region_"),
            col("size").alias("region_points"),
        )
    )


def pollution_plumes(
    readings: DataFrame, threshold: float = UNHEALTHY.low
) -> DataFrame:
    """Summarize plumes: polluted cells connected by a shared edge or across consecutive hours."""
    polluted_cells = (
        get_hourly_pm25(filter_on_grid(readings))
        .filter(col("pm2_5") >= threshold)
        .select(encode_cell("epoch_hour").alias("cell"), "pm2_5")
    )
    return (
        label_cells(polluted_cells, (EAST_STRIDE, NORTH_STRIDE, TIME_STRIDE))
        .groupBy("label")
        .agg(
            F.min("cell").alias("first"),
            F.max("cell").alias("last"),
            count("*").alias("cells"),
            count_distinct(col("cell").bitwiseAND(TIME_STRIDE - 1)).alias("points"),
            F.max("pm2_5").alias("peak_pm2_5"),
        )
        .select(
            hour_start(cell_step("first")).alias("first_hour"),
            *cell_point("first", "origin_"),
            hour_start(cell_step("last")).alias("last_hour"),
            "cells",
            "points",
            "peak_pm2_5",
        )
    )


def spatial_outliers(
    readings: DataFrame, factor: float = 4, min_neighbours: int = 3
) -> DataFrame:
    """Find hourly values more than ``factor`` times above or below their eight neighbours' median.

    Values are shuffled once by hour and latitude strip, with boundary rows replicated to the adjacent
    strip. Each task then fans them out to their neighbours, in cell order for memory locality.
    """

    def strip_id(cell: Column) -> Column:
        return floor(cell / (_STRIP_ROWS * NORTH_STRIDE))

    cell = col("cell")
    target_cell = col("cell") + col("offset")
    strip_ids = sequence(strip_id(cell - NORTH_STRIDE), strip_id(cell + NORTH_STRIDE))
    offsets = [
        north + east
        for north in (-NORTH_STRIDE, 0, NORTH_STRIDE)
        for east in (-EAST_STRIDE, 0, EAST_STRIDE)
    ]
    value_by_offset = {
        offset: expr(f"max(IF(offset = {offset}, pm2_5, NULL))") for offset in offsets
    }
    centre_value = value_by_offset.pop(0)
    pm2_5 = col("pm2_5")
    median = col("neighbour_median")
    direction = when(pm2_5 > median * factor, "high").when(
        pm2_5 < median / factor, "low"
    )
    cell_values = (
        get_hourly_pm25(filter_on_grid(readings))
        .select(encode_cell("epoch_hour").alias("cell"), "pm2_5")
        .withColumn("strip", explode(strip_ids))
    )
    return (
        spread(cell_values, "strip", like=readings)
        .sortWithinPartitions(cell)
        .withColumn("offset", explode(lit(offsets)))
        .filter(strip_id(target_cell) == col("strip"))
        .groupBy("strip", target_cell.alias("cell"))
        .agg(
            centre_value.alias("pm2_5"),
            array(*value_by_offset.values()).alias("around"),
        )
        .filter(
            (pm2_5 > array_min("around") * factor)
            | (pm2_5 < array_max("around") / factor)
        )
        .withColumn("around", array_compact("around"))
        .select(
            *cell_point("cell"),
            hour_start(cell_step("cell")).alias("hour_start"),
            "pm2_5",
            size("around").alias("neighbours"),
            lower_median(col("around")).alias("neighbour_median"),
        )
        .withColumn("direction", direction)
        .filter((col("neighbours") >= min_neighbours) & col("direction").isNotNull())
    )
