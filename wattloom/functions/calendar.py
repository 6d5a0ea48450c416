"""Market calendar expressions: date fields, market regimes and time-of-use tariff bands."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, weekofyear, when

from wattloom.functions.clock import local_date, to_local_hour
from wattloom.market import ZONE, get_day_start

CALENDAR_FIELDS = ("year", "month", "dow", "woy", "day", "hour", "is_weekend")
SATURDAY = 5

# Periods with distinct price behavior, as flag name -> (first day, last day).
MARKET_REGIMES = {
    "is_covid": (date(2020, 3, 14), date(2021, 5, 9)),
    "is_covid_lockdown": (date(2020, 3, 14), date(2020, 6, 21)),
    "market_crisis_2022": (date(2021, 9, 1), date(2023, 4, 1)),
    "war_shock": (date(2022, 2, 24), date(2022, 6, 14)),
    "iberian_exception": (date(2022, 6, 15), date(2023, 12, 31)),
}


@dataclass(frozen=True)
class Tariff:
    """Spain's time-of-use tariff: two seasonal bands before `reform`, three bands since. Ranges are inclusive."""

    reform: date = date(2021, 6, 1)
    night_hours: tuple[int, int] = (0, 7)
    morning_peak_hours: tuple[int, int] = (10, 13)
    evening_peak_hours: tuple[int, int] = (18, 21)
    old_summer_months: tuple[int, int] = (4, 9)
    old_summer_peak_hours: tuple[int, int] = (13, 22)
    old_winter_peak_hours: tuple[int, int] = (12, 21)


def build_calendar_fields(zone: str = ZONE) -> dict[str, Column]:
    """Build the `CALENDAR_FIELDS` from `ts` in local time. Monday is weekday 0 and weeks are ISO weeks."""
    day = local_date(zone=zone)
    weekday = F.weekday(day)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "dow": weekday,
        "woy": weekofyear(day),
        "day": dayofmonth(day),
        "hour": to_local_hour(zone=zone),
        "is_weekend": (weekday >= SATURDAY).cast("int"),
    }


def build_regime_flags(
    regimes: Mapping[str, tuple[date, date]] = MARKET_REGIMES, zone: str = ZONE
) -> dict[str, Column]:
    """Build a 0/1 flag per regime, set from 00:00 local time on its first day through 00:00 on its last day."""
    ts = col("ts")
    return {
        name: ts.between(
            get_day_start(first_day, zone), get_day_start(last_day, zone)
        ).cast("int")
        for name, (first_day, last_day) in regimes.items()
    }


def get_tariff_band(
    day: Column, hour: Column, is_holiday: Column, tariff: Tariff = Tariff()
) -> Column:
    """Return the tariff band for a local date and hour. The pre-reform tariff ignores weekends and holidays."""
    is_old_peak = when(
        F.month(day).between(*tariff.old_summer_months),
        hour.between(*tariff.old_summer_peak_hours),
    ).otherwise(hour.between(*tariff.old_winter_peak_hours))
    return (
        when(day < tariff.reform, when(is_old_peak, "Old_Punta").otherwise("Old_Valle"))
        .when(
            is_holiday
            | (F.weekday(day) >= SATURDAY)
            | hour.between(*tariff.night_hours),
            "P3_Valle",
        )
        .when(
            hour.between(*tariff.morning_peak_hours)
            | hour.between(*tariff.evening_peak_hours),
            "P1_Punta",
        )
        .otherwise("P2_Llano")
    )


def is_in_period(
    year: int | None = None, month: int | None = None, zone: str = ZONE
) -> Column:
    """Check whether `ts` falls in the given local year and month. An omitted argument matches any value.

    When `year` is given, the predicate is a simple range on `ts` that is pushed down to the Parquet scan.
    """
    if year is None:
        return lit(True) if month is None else F.month(local_date(zone=zone)) == month
    first_month, last_month = (1, 12) if month is None else (month, month)
    start = date(year, first_month, 1)
    end = date(year + last_month // 12, last_month % 12 + 1, 1)
    return (col("ts") >= get_day_start(start, zone)) & (
        col("ts") < get_day_start(end, zone)
    )
