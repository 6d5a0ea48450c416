from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import frame, hour, parse_local_time, collect_sorted_rows
from wattloom.functions.calendar import is_in_period
from wattloom.functions.clock import floor_datetime_to_hour, format_local_timestamp
from wattloom.functions.terms import build_trend
from wattloom.market import get_history_start, get_outlook_end
from wattloom.operators.enrich import with_calendar
from wattloom.operators.grid import build_hourly_grid
from wattloom.sources.holidays import GOOD_FRIDAY, spanish_holidays
from wattloom.sources.inputs import read_holidays


def collect_calendar_fields(spark, times, *columns):
    df = frame(
        spark,
        "label string, ts timestamp",
        [(time, parse_local_time(time)) for time in times],
    )
    calendar_df = with_calendar(df, spanish_holidays(spark, range(2020, 2025)))
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in collect_sorted_rows(calendar_df, "label", *columns)
    }


def test_tariff_period_boundaries(spark):
    expected = {
        "2021-03-31 12:00": "Old_Punta",
        "2021-03-31 22:00": "Old_Valle",
        "2021-04-03 12:00": "Old_Valle",
        "2021-04-03 22:00": "Old_Punta",
        "2021-05-31 23:00": "Old_Valle",
        "2021-06-01 00:00": "P3_Valle",
        "2021-06-01 08:00": "P2_Llano",
        "2021-06-01 10:00": "P1_Punta",
        "2021-06-01 14:00": "P2_Llano",
        "2021-06-01 18:00": "P1_Punta",
        "2021-06-01 22:00": "P2_Llano",
        "2021-06-05 11:00": "P3_Valle",
        "2024-01-01 11:00": "P3_Valle",
    }
    assert collect_calendar_fields(spark, expected, "tariff_period") == expected


def test_iso_week_can_belong_to_previous_year(spark):
    assert collect_calendar_fields(
        spark, ["2021-01-03"], "year", "woy", "dow", "is_weekend"
    ) == {"2021-01-03": (2021, 53, 6, 1)}


def test_market_period_ends_at_start_of_its_last_day(spark):
    expected = {
        "2022-02-23 23:00": 0,
        "2022-02-24 00:00": 1,
        "2022-06-14 00:00": 1,
        "2022-06-14 01:00": 0,
    }
    assert collect_calendar_fields(spark, expected, "war_shock") == expected


def test_hourly_grid_and_trend_follow_dst_transitions(spark):
    dst_days = [
        (i, parse_local_time(day), parse_local_time(f"{day} 23:00"))
        for i, day in enumerate(["2024-03-31", "2024-10-27"])
    ]
    grid_df = build_hourly_grid(
        frame(spark, "geo_id bigint, first_ts timestamp, last_ts timestamp", dst_days),
        ["geo_id", "first_ts"],
    )
    rows = collect_sorted_rows(
        grid_df.select(
            "ts",
            "geo_id",
            build_trend().alias("trend"),
            format_local_timestamp().alias("text"),
        )
    )
    assert [row[2] for row in rows if row[1] == 0] == [1, 2, *range(4, 25)]
    assert [row[2] for row in rows if row[1] == 1] == [1, 2, 3, *range(3, 25)]
    assert [row[3] for row in rows if row[2] == 3] == [
        "2024-10-27 02:00:00+02:00",
        "2024-10-27 02:00:00+01:00",
    ]


def test_format_local_timestamp_uses_offset_of_given_zone(spark):
    formatted_cols = [
        format_local_timestamp(lit(hour(1)), zone)
        for zone in ("Asia/Kolkata", "America/St_Johns")
    ]
    assert tuple(spark.range(1).select(*formatted_cols).first()) == (
        "2024-01-08 05:30:00+05:30",
        "2024-01-07 20:30:00-03:30",
    )


@pytest.mark.parametrize(
    ("year", "month", "kept"),
    [
        (2024, None, [1, 2]),
        (None, 12, [0, 2]),
        (2024, 12, [2]),
        (None, None, [0, 1, 2, 3]),
    ],
)
def test_periods_start_at_local_midnight(spark, year, month, kept):
    times = [
        "2023-12-31 23:59",
        "2024-01-01 00:00",
        "2024-12-31 23:59",
        "2025-01-01 00:00",
    ]
    df = frame(
        spark,
        "i int, ts timestamp",
        [(i, parse_local_time(time)) for i, time in enumerate(times)],
    )
    assert [
        i for (i,) in collect_sorted_rows(df.filter(is_in_period(year, month)), "i")
    ] == kept


def test_scoring_range_uses_calendar_days():
    assert get_history_start(parse_local_time("2024-04-05 00:00")) == parse_local_time(
        "2024-03-20 00:00"
    )
    assert get_outlook_end(parse_local_time("2024-10-26 09:30")) == parse_local_time(
        "2024-10-27 23:00"
    )


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="no time zone"):
        floor_datetime_to_hour(datetime(2024, 1, 1))


def test_missing_calendar_falls_back_to_built_in_holidays(spark, tmp_path):
    good_fridays_df = read_holidays(spark, str(tmp_path)).filter(
        col("holiday_name") == GOOD_FRIDAY
    )
    days = [
        day
        for (day,) in collect_sorted_rows(good_fridays_df, "holiday_date")
        if 2020 <= day.year <= 2024
    ]
    assert days == [
        date(2020, 4, 10),
        date(2021, 4, 2),
        date(2022, 4, 15),
        date(2023, 4, 7),
        date(2024, 3, 29),
    ]
