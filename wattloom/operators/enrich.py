"""Enrich rows with calendar, holiday, tariff and net-load columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from wattloom.functions.calendar import (
    Tariff,
    build_calendar_fields,
    build_regime_flags,
    get_tariff_band,
)
from wattloom.functions.clock import local_date, to_local_hour
from wattloom.functions.terms import build_net_load_fields, build_weather_max_aggs
from wattloom.market import AREA, COUNTRY, ZONE
from wattloom.operators.joins import join_series_stats
from wattloom.scratch import checkpoint

NOT_A_HOLIDAY = "Not Holiday"


def with_holidays(
    df: DataFrame, calendar: DataFrame, country: str = COUNTRY, zone: str = ZONE
) -> DataFrame:
    """Add `is_national_holiday` (0/1) and `holiday_name`."""
    holidays_df = (
        calendar.filter(col("country") == country)
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("_name"))
    )
    # One row per date limits the broadcast to 366 rows per year, regardless of input size.
    joined_df = df.withColumn("holiday_date", local_date(zone=zone)).join(
        broadcast(holidays_df), "holiday_date", "left"
    )
    return joined_df.withColumns(
        {
            "is_national_holiday": expr("CAST(_name IS NOT NULL AS INT)"),
            "holiday_name": coalesce("_name", lit(NOT_A_HOLIDAY)),
        }
    ).drop("holiday_date", "_name")


def with_tariff(
    df: DataFrame,
    calendar: DataFrame,
    tariff: Tariff = Tariff(),
    country: str = COUNTRY,
    zone: str = ZONE,
) -> DataFrame:
    """Add the holiday columns and `tariff_period`, which depends on them."""
    tariff_band = get_tariff_band(
        local_date(zone=zone),
        to_local_hour(zone=zone),
        expr("is_national_holiday = 1"),
        tariff,
    )
    return with_holidays(df, calendar, country, zone).withColumn(
        "tariff_period", tariff_band
    )


def with_calendar(
    df: DataFrame, calendar: DataFrame, country: str = COUNTRY, zone: str = ZONE
) -> DataFrame:
    """Add date fields, market regime flags, holidays and the tariff band."""
    enriched_df = df.withColumns(
        build_calendar_fields(zone) | build_regime_flags(zone=zone)
    )
    return with_tariff(enriched_df, calendar, country=country, zone=zone)


def with_net_load(df: DataFrame, keys: Sequence[str] = AREA) -> DataFrame:
    """Add the net-load columns, normalizing solar and wind by their maxima over each full series."""
    max_aggs = build_weather_max_aggs()
    maxima_df = checkpoint(
        df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in max_aggs.items()))
    )
    return (
        join_series_stats(df, maxima_df, keys)
        .withColumns(build_net_load_fields())
        .drop(*max_aggs)
    )
