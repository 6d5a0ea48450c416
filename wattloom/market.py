"""Default market and forecasting settings for jobs."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

ZONE = "Europe/Madrid"
COUNTRY = "ES"
AREA = ("geo_id",)

# Indicator IDs in the source feed.
PRICE_INDICATOR = "600"
DEMAND_INDICATOR = "1293"

WEATHER_MEASURES = (
    "temperature_2m",
    "wind_speed_100m",
    "solar_radiation",
    "cloud_cover",
    "rain",
)
DEMAND_STATS = (
    "demand_hourly_min",
    "demand_hourly_max",
    "demand_hourly_mean",
    "demand_hourly_std",
)
MARKET_MEASURES = (*WEATHER_MEASURES, "price", *DEMAND_STATS)

HORIZON = 24
N_FOLDS = 5
HISTORY_DAYS = 16
MODEL_MAX_AGE = timedelta(days=7)


def get_day_start(day: date, zone: str = ZONE) -> datetime:
    """Return the start of `day` in the given time zone."""
    return datetime.combine(day, time(), ZoneInfo(zone))


def get_history_start(as_of: datetime, zone: str = ZONE) -> datetime:
    """Return the first hour of the lookback window for a forecast made at `as_of`."""
    return get_day_start(
        as_of.astimezone(ZoneInfo(zone)).date() - timedelta(days=HISTORY_DAYS), zone
    )


def get_outlook_end(as_of: datetime, zone: str = ZONE) -> datetime:
    """Return the last hour of the local day after `as_of`. Weather forecasts are expected through this hour."""
    return get_day_start(
        as_of.astimezone(ZoneInfo(zone)).date() + timedelta(days=1), zone
    ).replace(hour=23)


# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own `as_of`.
DEFAULT_AS_OF = get_day_start(date(2024, 12, 30))
