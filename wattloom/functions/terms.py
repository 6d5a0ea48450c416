"""Model features derived from a row's timestamp and a few per-series constants."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, expr, lit, radians, sin, try_divide

from wattloom.functions.clock import to_local_epoch_hour
from wattloom.market import ZONE

FOURIER_ORDER = 3
HOUR_TERMS = tuple(f"s_{j}" for j in range(2, 25))
LINEAR_TERMS = ("const", "trend", *HOUR_TERMS)
FOURIER_TERMS = tuple(
    f"{wave}_{k}" for k in range(1, FOURIER_ORDER + 1) for wave in ("sin", "cos")
)
NET_LOAD_FIELDS = ("renewable_potential_proxy", "net_load_proxy")


def build_trend(first_ts: Column | str = "first_ts", zone: str = ZONE) -> Column:
    """Build a 1-based trend from the series' first hour, in wall-clock hours to stay aligned with the local day."""
    return (
        to_local_epoch_hour("ts", zone) - to_local_epoch_hour(first_ts, zone) + 1
    ).cast("double")


def build_daily_phase() -> Column:
    """Return the hour of day relative to the series' first row, 0 to 23. Requires the `trend` column."""
    return expr("CAST(pmod(trend - 1, 24) AS INT)")


def build_level_terms() -> dict[str, Column]:
    """Build the intercept and an indicator for each daily phase except the first. Requires the `trend` column."""
    indicators = {
        name: expr(f"CAST(pmod(trend - 1, 24) = {index} AS DOUBLE)")
        for index, name in enumerate(HOUR_TERMS, 1)
    }
    return {"const": lit(1.0), **indicators}


def build_fourier_terms(hour: Column) -> dict[str, Column]:
    """Build sine and cosine terms for the first daily harmonics, a smooth alternative to the hour indicators."""
    terms = {}
    for k in range(1, FOURIER_ORDER + 1):
        angle = radians(hour * (k * 360 / 24))
        terms |= {f"sin_{k}": sin(angle), f"cos_{k}": cos(angle)}
    return terms


def build_weather_max_aggs() -> dict[str, Column]:
    """Build the max aggregates that `build_net_load_fields` uses to normalize solar radiation and wind speed."""
    return {"solar_max": F.max("solar_radiation"), "wind_max": F.max("wind_speed_100m")}


def build_net_load_fields() -> dict[str, Column]:
    """Build proxies for renewable potential and net load. Both are null if the solar or wind maximum is zero."""
    potential = try_divide("solar_radiation", "solar_max") + try_divide(
        "wind_speed_100m", "wind_max"
    )
    return {
        "renewable_potential_proxy": potential,
        "net_load_proxy": try_divide("demand_hourly_mean", potential + 1),
    }
