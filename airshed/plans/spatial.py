"""Named queries for spatial analysis of grid neighbourhoods, storms and stations."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import inpainting, lattice, proximity, sites, storms, surfaces
from airshed.operators.stations import get_latest_station_positions
from airshed.sources.tables import read_table


def spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly PM2.5 values that deviate sharply from neighbouring grid points."""
    return lattice.spatial_outliers(read_table(spark, data_dir, "lake_readings"))


def daily_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of polluted grid points for each day."""
    return lattice.hotspot_regions(read_table(spark, data_dir, "lake_readings"))


def pollution_plumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pollution plume across space and time as a single event."""
    return lattice.pollution_plumes(read_table(spark, data_dir, "lake_readings"))


def grid_hole_inpainting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each hourly PM2.5 grid by smooth interpolation from nearby points."""
    return inpainting.inpaint_holes(read_table(spark, data_dir, "lake_readings"))


def storm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PM2.5 at the points affected by each storm with the same points a day earlier."""
    tracks_df = read_table(spark, data_dir, "storm_tracks")
    return storms.compute_storm_exposure(
        tracks_df, read_table(spark, data_dir, "lake_readings")
    )


def station_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 25 km, for cross-checks and fallbacks."""
    return proximity.nearest_stations(
        get_latest_station_positions(read_table(spark, data_dir, "station_log"))
    )


def station_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stations into sites."""
    return sites.station_sites(
        get_latest_station_positions(read_table(spark, data_dir, "station_log"))
    )


def station_surface_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate station readings onto the grid as an hourly AQI surface."""
    return surfaces.interpolate_stations(read_table(spark, data_dir, "station_log"))


def station_grid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ground station with the gridded AQI at the same location and time."""
    station_log_df = read_table(spark, data_dir, "station_log")
    return surfaces.compare_with_grid(
        station_log_df, read_table(spark, data_dir, "lake_readings")
    )


def station_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration per station from its reported AQI to the grid's PM2.5."""
    station_log_df = read_table(spark, data_dir, "station_log")
    return surfaces.fit_station_calibration(
        station_log_df, read_table(spark, data_dir, "lake_readings")
    )


def station_grid_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the hourly grid with ground station readings and estimate uncertainty per point."""
    station_log_df = read_table(spark, data_dir, "station_log")
    return surfaces.fuse_with_grid(
        station_log_df, read_table(spark, data_dir, "lake_readings")
    )
