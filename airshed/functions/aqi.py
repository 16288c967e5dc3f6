"""Air quality index (AQI) formulas, piecewise linear in pollutant concentration.

Each formula is generated as a SQL string, so the DataFrame code and the warehouse's SQL function
share one definition. Arguments are column names or SQL expressions.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest


class Band(NamedTuple):
    """An inclusive concentration range from ``low`` to ``high``, with the AQI at each bound."""

    low: float
    high: float
    index_low: int
    index_high: int

    @property
    def slope(self) -> float:
        """AQI points per unit of concentration."""
        return (self.index_high - self.index_low) / (self.high - self.low)


# US EPA breakpoints (2012 edition) for PM2.5, in micrograms per cubic metre.
PM25_BANDS = (
    Band(0.0, 12.0, 0, 50),
    Band(12.1, 35.4, 51, 100),
    Band(35.5, 55.4, 101, 150),
    Band(55.5, 150.4, 151, 200),
    Band(150.5, 250.4, 201, 300),
    Band(250.5, 350.4, 301, 400),
    Band(350.5, 500.4, 401, 500),
)
# AQI stored in the warehouse when a concentration matches no band.
FALLBACK_AQI = 8.5
MODERATE, UNHEALTHY = PM25_BANDS[1], PM25_BANDS[3]

# US EPA breakpoints for the other pollutants, over the same seven AQI ranges: PM10 in micrograms
# per cubic metre, CO in ppm, the rest in ppb. Neither ozone scale covers all seven ranges.
_CONCENTRATION_BREAKPOINTS = {
    "pm10": (
        (0, 54),
        (55, 154),
        (155, 254),
        (255, 354),
        (355, 424),
        (425, 504),
        (505, 604),
    ),
    "o3": (None, None, (125, 164), (165, 204), (205, 404), (405, 504), (505, 604)),
    "o3_8h": ((0, 54), (55, 70), (71, 85), (86, 105), (106, 200), None, None),
    "so2": (
        (0, 35),
        (36, 75),
        (76, 185),
        (186, 304),
        (305, 604),
        (605, 804),
        (805, 1004),
    ),
    "no2": (
        (0, 53),
        (54, 100),
        (101, 360),
        (361, 649),
        (650, 1249),
        (1250, 1649),
        (1650, 2049),
    ),
    "co": (
        (0, 4.4),
        (4.5, 9.4),
        (9.5, 12.4),
        (12.5, 15.4),
        (15.5, 30.4),
        (30.5, 40.4),
        (40.5, 50.4),
    ),
}
# Conversion factors to micrograms per cubic metre. For gases: molar mass / 24.45 L (25 Celsius).
_MICROGRAMS_PER_UNIT = {
    "pm10": 1.0,
    "o3": 48.00 / 24.45,
    "o3_8h": 48.00 / 24.45,
    "so2": 64.07 / 24.45,
    "no2": 46.01 / 24.45,
    "co": 28010 / 24.45,
}
BANDS = {"pm2_5": PM25_BANDS} | {
    pollutant: tuple(
        band._replace(low=bounds[0] * factor, high=bounds[1] * factor)
        for band, bounds in zip(PM25_BANDS, _CONCENTRATION_BREAKPOINTS[pollutant])
        if bounds
    )
    for pollutant, factor in _MICROGRAMS_PER_UNIT.items()
}


def pm25_aqi_sql(concentration: str, unmatched: float | None = FALLBACK_AQI) -> str:
    """Build the SQL expression for :func:`pm25_aqi`."""
    value = f"({concentration})"
    cases = [
        f"WHEN {value} >= {band.low!r}D AND {value} <= {band.high!r}D "
        f"THEN {band.slope!r}D * ({value} - {band.low!r}D) + {band.index_low}"
        for band in PM25_BANDS
    ]
    if unmatched is not None:
        cases.append(f"WHEN {value} IS NOT NULL THEN {float(unmatched)!r}D")
    return f"CASE {' '.join(cases)} END"


def pm25_aqi(
    concentration: str = "pm2_5", unmatched: float | None = FALLBACK_AQI
) -> Column:
    """Compute the unrounded PM2.5 AQI used in the warehouse. Null input returns null.

    Concentrations that match no band return ``unmatched``: negative values, values between bands
    such as 12.05, and values above 500.4. The default of 8.5 therefore reports extreme pollution as
    clean air. This matches existing reports; pass ``None`` to get null instead.
    """
    return expr(pm25_aqi_sql(concentration, unmatched))


def pm25_aqi_decimal(concentration: str = "pm2_5") -> Column:
    """Compute the PM2.5 AQI of a decimal with scale 2 using exact arithmetic.

    The result is rounded half up to ``decimal(5,2)``, or null if no band matches.
    """
    hundredths = f"CAST(({concentration}) * 100 AS BIGINT)"
    cases = []
    for band in PM25_BANDS:
        low = round(band.low * 100)
        width = round((band.high - band.low) * 100)
        numerator = (
            f"{100 * (band.index_high - band.index_low)} * ({hundredths} - {low})"
        )
        cases.append(
            f"WHEN ({concentration}) >= {band.low} AND ({concentration}) <= {band.high} "
            f"THEN {100 * band.index_low} + (2 * {numerator} + {width}) DIV {2 * width}"
        )
    return expr(f"CAST(CASE {' '.join(cases)} END * 0.01 AS DECIMAL(5, 2))")


def sub_index(pollutant: str, ozone_mean: str = "o3") -> Column:
    """Compute the AQI sub-index of a pollutant column given in micrograms per cubic metre.

    Unlike :func:`pm25_aqi`, this is monotonic: values between bands are clamped to the lower band's
    maximum AQI, and values above the scale return 500. Negative values return null.
    Ozone uses the greater of its one-hour AQI and the AQI of the eight-hour ``ozone_mean``.
    """
    aqi = _interpolate_aqi(pollutant, BANDS[pollutant])
    return (
        greatest(aqi, _interpolate_aqi(ozone_mean, BANDS["o3_8h"]))
        if pollutant == "o3"
        else aqi
    )


def _interpolate_aqi(value: str, bands: tuple[Band, ...]) -> Column:
    # Look up the band, then apply a single formula. Inlining seven formulas for each of six
    # pollutants would generate a method too large for the JVM to compile.
    cases = " ".join(
        f"WHEN {value} >= {band.low!r}D THEN struct({band.low!r}D AS low, "
        f"{band.slope!r}D AS slope, {band.index_low} AS base, {band.index_high} AS top)"
        for band in reversed(bands)
    )
    interpolation_sql = (
        f"least(band.slope * ({value} - band.low) + band.base, band.top)"
    )
    return expr(f"transform(array(CASE {cases} END), band -> {interpolation_sql})[0]")
