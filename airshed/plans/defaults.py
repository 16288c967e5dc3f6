"""Default parameters shared by several named queries."""

from datetime import UTC, date, datetime

from airshed.functions.geo import Point

# Default date for the daily page and the map animation.
PAGE_DAY = date(2025, 6, 7)
# First date the warehouse has not processed; also the start of the models' test period.
CURSOR_DAY = date(2025, 6, 9)
# Timestamp used as the current time for the live page.
LIVE_NOW = datetime(2025, 6, 11, 12, tzinfo=UTC)

FORECAST_POINT = Point(21.0, 105.75)
FORECAST_MONTH = 4
FORECAST_DAY = date(2025, 6, 14)
