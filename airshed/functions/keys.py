"""Surrogate keys for the warehouse.

Hashed IDs are 32-bit and collide on large datasets. They are used as lookup keys, but never as
grouping or merge keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, make_date, pmod

from airshed.functions.clock import Day, calendar_day
from airshed.functions.columns import ColumnOrName, as_column


def date_id_of(day: Day) -> int:
    """Convert a date or epoch day to a yyyymmdd integer key."""
    year, month, day_of_month = calendar_day(day)
    return year * 10000 + month * 100 + day_of_month


def date_id(day: ColumnOrName) -> Column:
    """Convert a date column to a yyyymmdd integer key."""
    return F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + dayofmonth(day)


def date_from_id(key: ColumnOrName = "date_id") -> Column:
    """Convert a ``date_id`` back to a date, avoiding a join to the date dimension."""
    key = as_column(key)
    parts = (floor(key / 10000), pmod(key, 10000) / 100, pmod(key, 100))
    return make_date(*(part.cast("int") for part in parts))


def location_id(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return the Murmur3 hash of a point's coordinates, cast to doubles."""
    return F.hash(as_column(lat).cast("double"), as_column(lon).cast("double"))


def fact_id(
    day: ColumnOrName = "date_id",
    hour: ColumnOrName = "hour",
    location: ColumnOrName = "location_id",
) -> Column:
    """Return the Murmur3 hash of a fact's composite key.

    The casts are required because the hash depends on each column's integer width.
    """
    return F.hash(
        as_column(day).cast("bigint"),
        as_column(hour).cast("int"),
        as_column(location).cast("int"),
    )
