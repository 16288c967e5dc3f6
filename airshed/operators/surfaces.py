"""Comparison, calibration, interpolation and fusion of ground station and grid data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from airshed.functions.aqi import PM25_BANDS, sub_index
from airshed.functions.clock import HOUR, epoch_day, epoch_hour, hour_start
from airshed.functions.geo import snap_to_grid
from airshed.operators.lattice import filter_on_grid
from airshed.operators.proximity import explode_grid_points_within_radius
from airshed.operators.readings import (
    collect_distinct_days,
    get_hourly_pm25,
    get_latest_readings_with_aqi,
    filter_days,
)
from airshed.operators.stations import get_geolocated_readings
from airshed.schemas import POINT_COLUMNS
from airshed.sources.scratch import materialize

_CELL_HOUR_KEY = ["epoch_hour", *POINT_COLUMNS]
_MAX_AQI = float(PM25_BANDS[-1].index_high)


def snap_readings_to_grid(log: DataFrame) -> DataFrame:
    """Snap distinct geolocated readings to the nearest grid point and add epoch seconds ``dt``."""
    return (
        get_geolocated_readings(log)
        .distinct()
        .withColumns({axis: snap_to_grid(axis) for axis in POINT_COLUMNS})
        .withColumn("dt", unix_seconds("measured_at"))
    )


def _filter_to_log_period(
    readings: DataFrame, log: DataFrame, days_before: int = 0
) -> DataFrame:
    """Filter the lake to the log's dates plus a lookback, usually a few days out of years."""
    log_days = collect_distinct_days(log, unix_seconds("measured_at"))
    days = {day - offset for day in log_days for offset in range(days_before + 1)}
    return filter_days(readings, sorted(days))


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)


def compare_with_grid(
    log: DataFrame, readings: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Compare each station's AQI with its cell's latest grid AQI as of each reading's time."""
    if not 0 <= max_age_hours <= 24:
        raise ValueError(f"max_age_hours must lie from 0 to 24, got {max_age_hours}")
    join_key = [*POINT_COLUMNS, "dt"]
    station_readings = snap_readings_to_grid(log)
    grid_readings = get_latest_readings_with_aqi(
        _filter_to_log_period(readings, log, days_before=1)
    )
    max_age_seconds = max_age_hours * HOUR
    matches = _join_aqi_as_of(
        station_readings.select(join_key).distinct(), grid_readings, max_age_seconds
    )
    is_fresh = col("measured_at") <= timestamp_seconds(col("grid_dt") + max_age_seconds)
    station_aqi = col("aqi")
    grid_aqi = when(is_fresh, col("grid_aqi"))
    return (
        station_readings.join(matches, join_key, "left")
        .groupBy("uid")
        .agg(
            count("*").alias("readings"),
            count(grid_aqi).alias("matched"),
            avg(when(grid_aqi.isNotNull(), station_aqi)).alias("mean_station_aqi"),
            avg(grid_aqi).alias("mean_grid_aqi"),
            avg(F.abs(station_aqi - grid_aqi)).alias("mean_abs_diff"),
        )
    )


def _join_aqi_as_of(
    lookup_keys: DataFrame, grid_readings: DataFrame, max_age_seconds: int
) -> DataFrame:
    """As-of join distinct (point, ``dt``) keys to the latest grid AQI within ``max_age_seconds``.

    Both sides are unioned and forward-filled per point and day, with end-of-day grid values copied
    into the next day. The number of seconds in a day bounds each window partition, even for a cell
    with many stations.
    """
    valid_days = explode(
        sequence(epoch_day("dt"), epoch_day(col("dt") + max_age_seconds))
    )
    grid_values = grid_readings.filter(col("aqi").isNotNull()).select(
        *POINT_COLUMNS, "dt", "aqi", valid_days.alias("day")
    )
    lookups = lookup_keys.withColumn("day", epoch_day("dt"))
    is_lookup = col("aqi").isNull()
    running_window = Window.partitionBy("day", *POINT_COLUMNS).orderBy("dt", is_lookup)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_fill_cols = {
        "grid_aqi": last("aqi", ignorenulls=True).over(running_window),
        "grid_dt": F.max(when(~is_lookup, col("dt"))).over(running_window),
    }
    return (
        grid_values.unionByName(lookups, allowMissingColumns=True)
        .withColumns(forward_fill_cols)
        .filter(is_lookup & (col("dt") - col("grid_dt") <= max_age_seconds))
        .select(*POINT_COLUMNS, "dt", *forward_fill_cols)
    )


def fit_station_calibration(
    log: DataFrame, readings: DataFrame, min_pairs: int = 24
) -> DataFrame:
    """Fit a least-squares line per station, predicting its cell's same-hour PM2.5 from its AQI."""
    covariance = covar_pop("pm2_5", "aqi")
    slope = try_divide(covariance, var_pop("aqi"))
    return (
        snap_readings_to_grid(log)
        .withColumn("epoch_hour", epoch_hour("dt"))
        .join(get_hourly_pm25(_filter_to_log_period(readings, log)), _CELL_HOUR_KEY)
        .groupBy("uid")
        .agg(
            count("*").alias("pairs"),
            slope.alias("slope"),
            (avg("pm2_5") - slope * avg("aqi")).alias("intercept"),
            (slope * try_divide(covariance, var_pop("pm2_5"))).alias("r_squared"),
            ((F.min("aqi") < F.max("aqi")) & (F.min("pm2_5") < F.max("pm2_5"))).alias(
                "varying"
            ),
        )
        .filter(col("varying") & (col("pairs") >= min_pairs))
        .drop("varying")
    )


def _get_latest_per_station_hour(readings: DataFrame) -> DataFrame:
    """Return the latest reading per station and hour to avoid overweighting frequent reporters."""
    return (
        readings.groupBy(
            "uid", epoch_hour(unix_seconds("measured_at")).alias("epoch_hour")
        )
        .agg(F.max(struct("measured_at", "aqi", *POINT_COLUMNS)).alias("last"))
        .select("epoch_hour", "last.lat", "last.lon", "last.aqi")
    )


def interpolate_stations(log: DataFrame, radius_km: float = 25) -> DataFrame:
    """Interpolate hourly station AQI onto nearby grid points, weighted by inverse squared distance.

    Distances under 1 km are clamped to 1 km, so a station on a grid point can't get all the weight.
    """
    weight = F.pow(greatest("km", lit(1.0)), -2)
    weighted_mean = F.sum(weight * col("aqi")) / F.sum(weight)
    return (
        explode_grid_points_within_radius(
            _get_latest_per_station_hour(get_geolocated_readings(log)), radius_km
        )
        .groupBy(hour_start("epoch_hour").alias("hour_start"), "grid_lat", "grid_lon")
        .agg(
            count("*").alias("stations"),
            _clamp(weighted_mean, F.min("aqi"), F.max("aqi")).alias("aqi"),
        )
        .withColumnsRenamed({"grid_lat": "lat", "grid_lon": "lon"})
    )


def fuse_with_grid(
    log: DataFrame, readings: DataFrame, scale_km: float = 20
) -> DataFrame:
    """Correct the hourly grid AQI using nearby stations and estimate a standard error per point.

    The grid is the prior, and each cell with stations provides an observation of the grid's error.
    Error correlation decays with distance as a Gaussian kernel with length scale ``scale_km``,
    truncated at twice that distance. The prior and observations are combined by inverse-variance
    weighting, treating cells as independent. Points with no nearby stations keep the grid's value
    and standard error.

    Both error variances are estimated from the data. If no station reading matches a grid point
    and hour, they cannot be estimated and ``uncertainty`` is null.
    """

    def get_hourly_grid_aqi(df: DataFrame) -> DataFrame:
        return get_hourly_pm25(filter_on_grid(df)).select(
            *_CELL_HOUR_KEY, sub_index("pm2_5").alias("grid_aqi")
        )

    valid_station_readings = get_geolocated_readings(log).filter(
        col("aqi").between(0, _MAX_AQI)
    )
    residuals = materialize(
        _get_latest_per_station_hour(valid_station_readings)
        .groupBy(
            "epoch_hour", *(snap_to_grid(axis).alias(axis) for axis in POINT_COLUMNS)
        )
        .agg(
            count("*").alias("stations"),
            avg("aqi").alias("station_aqi"),
            var_pop("aqi").alias("scatter"),
        )
        .join(get_hourly_grid_aqi(_filter_to_log_period(readings, log)), _CELL_HOUR_KEY)
        .withColumn("error", col("station_aqi") - col("grid_aqi"))
    )
    grid_variance, station_variance = (
        lit(v).cast("double") for v in _estimate_error_variances(residuals)
    )

    correlation = exp(-F.pow(col("km") / scale_km, 2) / 2)
    noise_variance = station_variance / col("stations") + grid_variance * (
        1 - correlation * correlation
    )
    update_terms = (
        explode_grid_points_within_radius(residuals, 2 * scale_km)
        .groupBy(
            "epoch_hour", col("grid_lat").alias("lat"), col("grid_lon").alias("lon")
        )
        .agg(
            F.sum("stations").alias("stations"),
            F.sum(correlation * correlation / noise_variance).alias("precision"),
            F.sum(correlation * col("error") / noise_variance).alias("pull"),
        )
    )
    posterior_variance = 1 / (1 / grid_variance + col("precision"))
    fused_aqi = col("grid_aqi") + coalesce(col("pull") * posterior_variance, lit(0.0))
    return (
        get_hourly_grid_aqi(readings)
        .join(update_terms, _CELL_HOUR_KEY, "left")
        .fillna(0, ["stations", "precision", "pull"])
        .select(
            hour_start("epoch_hour").alias("hour_start"),
            *POINT_COLUMNS,
            "grid_aqi",
            "stations",
            _clamp(fused_aqi, lit(0.0), lit(_MAX_AQI)).alias("fused_aqi"),
            sqrt(posterior_variance).alias("uncertainty"),
        )
    )


def _estimate_error_variances(
    residuals: DataFrame,
) -> tuple[float | None, float | None]:
    """Estimate the grid and single-station error variances, each floored at 1 AQI point squared.

    Variance within a cell and hour is attributed to station error, and the rest of the mean squared
    residual to the grid. If no two stations share a cell and hour, it is split equally.
    """
    mean_squared_residual, station_variance, mean_inverse_count = residuals.selectExpr(
        "avg(error * error)",
        "try_divide(sum(scatter * stations), sum(stations - 1))",
        "avg(1 / stations)",
    ).first()
    if mean_squared_residual is None:
        return None, None
    if station_variance is None:
        station_variance = mean_squared_residual / 2
    return max(mean_squared_residual - station_variance * mean_inverse_count, 1.0), max(
        station_variance, 1.0
    )
