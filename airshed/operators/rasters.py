"""Conversion of a day's readings to hourly rasters for map animation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
)

from airshed.functions.clock import hour_of_day
from airshed.functions.geo import DEFAULT_GRID, Grid
from airshed.operators.readings import get_hourly_readings, filter_days
from airshed.schemas import POLLUTANTS


def build_raster_frames(
    readings: DataFrame, day: date, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Build a raster per tile, hour and pollutant, with rows north to south, columns west to east.

    Tiles have the shape of ``grid`` and repeat east and west of it, which bounds the record size.
    Every tile with a reading gets all 24 hours, and missing values are filled with nulls.
    """
    height = len(grid.latitudes)
    width = len(grid.longitudes)
    row_index = F.round((grid.north - col("lat")) / grid.step, 9)
    col_index = F.round((col("lon") - grid.west) / grid.step, 9)
    is_on_grid = (
        row_index.between(0, height - 1) & (row_index % 1 == 0) & (col_index % 1 == 0)
    )
    tile = floor(col_index / width).alias("tile")
    grid_readings = filter_days(readings, [day]).filter(is_on_grid)

    frames = (
        get_hourly_readings(grid_readings, *POLLUTANTS)
        .groupBy(
            tile,
            hour_of_day("epoch_hour").alias("hour"),
            row_index.cast("int").alias("line"),
        )
        .agg(
            _collect_position_map(
                pmod(col_index.cast("int"), width), struct(*POLLUTANTS)
            ).alias("cells")
        )
        .groupBy("tile", "hour")
        .agg(
            _collect_position_map(
                col("line"), _map_to_dense_array(col("cells"), width)
            ).alias("lines")
        )
    )
    tile_hours = (
        grid_readings.select(tile)
        .distinct()
        .withColumn("hour", expr("explode(sequence(0, 23))"))
    )
    null_row = array_repeat(lit(None), width)
    frame = transform(
        _map_to_dense_array(col("lines"), height), lambda row: coalesce(row, null_row)
    )

    def extract_raster(pollutant: str) -> Column:
        return transform("frame", lambda row: row[pollutant]).alias(pollutant)

    tile_lon = grid.west + col("tile") * (width * float(grid.step))
    return (
        tile_hours.join(frames, ["tile", "hour"], "left")
        .select(tile_lon.alias("tile_lon"), "hour", frame.alias("frame"))
        .select("tile_lon", "hour", *map(extract_raster, POLLUTANTS))
        .unpivot(["tile_lon", "hour"], list(POLLUTANTS), "attribute", "raster")
    )


def _collect_position_map(position: Column, value: Column) -> Column:
    return map_from_entries(collect_list(struct(position, value)))


def _map_to_dense_array(position_map: Column, length: int) -> Column:
    """Convert a position-to-value map to a dense array, with nulls for missing positions."""
    positions = sequence(lit(0), lit(length - 1))
    return transform(positions, lambda position: try_element_at(position_map, position))
