"""Tests for the arguments that select a report's period, axes, measure and holiday country."""

from datetime import date

import pytest

from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_output_table,
)
from wattloom.plans import common_sql, reports, reports_sql


def test_candles_are_filtered_by_period(spark, odd_dir):
    march_sql = f"SELECT * FROM ({reports_sql.DAILY_CANDLES}) WHERE local_date BETWEEN '2024-03-01' AND '2024-03-31'"
    assert_same_rows(
        reports.ohlc_daily(spark, odd_dir, year=2024, month=3),
        run_sql(march_sql, odd_dir),
    )
    assert {
        day.year
        for (day,) in collect_sorted_rows(
            reports.ohlc_weekly(spark, odd_dir, year=2021), "week_end"
        )
    } == {2021}


def test_holidays_are_filtered_by_country(spark, odd_dir):
    assert set(
        collect_sorted_rows(
            reports.ohlc_holidays(spark, odd_dir, country="XA"), "local_date"
        )
    ) == {(date(2024, 12, 25),)}


def test_profile_bar_and_box_reports_accept_any_axis_and_measure(spark, odd_dir):
    def run_reference_query(columns: str):
        return run_sql(
            f"SELECT geo_id, {columns} FROM {common_sql.REPORT_ROWS} GROUP BY ALL",
            odd_dir,
        )

    profile_df = reports.mean_profile(
        spark, odd_dir, {"rain": ("dow", "hour")}, y="rain"
    ).drop("profile", "n")
    assert_same_rows(
        profile_df,
        run_reference_query("dow AS color, hour AS x, avg(rain) AS mean_rain"),
    )
    bar_profile_df = reports.bar_profile(spark, odd_dir, x="dow", y="rain").drop(
        "scale_min", "scale_max"
    )
    assert_same_rows(bar_profile_df, run_reference_query("dow, avg(rain) AS mean_rain"))
    box_stats_df = reports.box_stats(spark, odd_dir, x="month", y="rain").select(
        "geo_id", "month", "median"
    )
    assert_same_rows(box_stats_df, run_reference_query("month, median(rain) AS median"))


def test_filtered_cube_overwrites_previous_cube(spark, odd_dir, tmp_path):
    reports.market_cube(spark, odd_dir, tmp_path, ["dow"], ["price"])
    reports.market_cube(
        spark,
        odd_dir,
        tmp_path,
        ["month", "holiday_name"],
        ["rain"],
        "XA",
        year=2024,
        month=12,
    )
    cells = set(
        collect_sorted_rows(
            read_output_table(spark, tmp_path, "market_cube"),
            "y",
            "color_value",
            "x_value",
        )
    )
    holiday_cells = {
        ("rain", color, name)
        for color in ("all", "12")
        for name in ("Other", "Not Holiday")
    }
    assert cells == holiday_cells | {("rain", "all", "12")}
    with pytest.raises(ValueError, match="at least one dimension"):
        reports.market_cube(spark, odd_dir, dimensions=[])
