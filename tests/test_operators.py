"""Small operator tests with hand-computed results. Passing no keys treats the whole DataFrame as one series."""

from datetime import date

import pytest
from pyspark.sql.functions import avg

from tests.helpers import frame, hour, collect_sorted_rows
from wattloom.operators import grid, summaries
from wattloom.operators.enrich import with_net_load
from wattloom.operators.scaling import apply_scales, fit_scales
from wattloom.operators.series import Series


def make_prices_df(spark, prices_by_hour: dict):
    return frame(
        spark,
        "ts timestamp, price double",
        [(hour(offset), price) for offset, price in prices_by_hour.items()],
    )


def test_resample_includes_empty_hours_and_aggregate_hourly_omits_them(spark):
    df = make_prices_df(spark, {0: 10.0, 0.5: 20.0, 2.2: 40.0})
    aggregations = {"mean": avg("price")}
    assert collect_sorted_rows(grid.aggregate_hourly(df, aggregations, keys=())) == [
        (hour(0), 15),
        (hour(2), 40),
    ]
    assert collect_sorted_rows(grid.resample(df, aggregations, keys=())) == [
        (hour(0), 15),
        (hour(1), None),
        (hour(2), 40),
    ]


def test_finds_missing_hours_within_data_range_or_explicit_bounds(spark):
    df = make_prices_df(spark, {0: 1.0, 1: None, 2.25: 1.0, 4: 1.0})
    assert collect_sorted_rows(grid.find_missing_hours(df, ())) == [
        (hour(2),),
        (hour(3),),
    ]
    assert collect_sorted_rows(
        grid.find_missing_hours(df, (), first=hour(3), last=hour(5))
    ) == [(hour(3),), (hour(5),)]


def test_finds_gaps_of_any_length_and_before_unix_epoch(spark):
    pre_epoch_offset = -500_000
    df = make_prices_df(
        spark,
        {
            pre_epoch_offset: 1.0,
            pre_epoch_offset + 2: 1.0,
            0: 1.0,
            1.5: 1.0,
            2: None,
            3: 1.0,
            9: None,
        },
    )
    assert collect_sorted_rows(grid.find_gaps(df, "price", keys=())) == [
        (hour(pre_epoch_offset + 1), hour(pre_epoch_offset + 1), 1),
        (hour(pre_epoch_offset + 3), hour(-1), -pre_epoch_offset - 3),
        (hour(2), hour(2), 1),
    ]


def test_candles_skip_null_prices_and_weeks_end_on_sunday(spark):
    df = make_prices_df(
        spark,
        dict(enumerate([None, 5.0, 9.0, -2.0, 4.0, None]))
        | {30: None, 167: 1.0, 168: 2.0},
    )
    assert collect_sorted_rows(
        summaries.compute_candles(df, summaries.daily_period(), keys=())
    )[:2] == [
        (date(2024, 1, 8), 5, 9, -2, 4, 4),
        (date(2024, 1, 14), 1, 1, 1, 1, 1),
    ]
    weekly_df = summaries.compute_candles(df, summaries.weekly_period(), keys=())
    assert collect_sorted_rows(weekly_df, "week_end", "close") == [
        (date(2024, 1, 14), 1),
        (date(2024, 1, 21), 2),
    ]


@pytest.mark.parametrize("size", [3, 1000])
def test_box_stats_with_one_outlier(spark, block_rows, size):
    block_rows(size)
    df = make_prices_df(
        spark, dict(enumerate([7.0, 100.0, 3.0, None, 1.0, 2.0, 6.0, 5.0, 4.0]))
    )
    assert collect_sorted_rows(summaries.boxes(Series.of(df, keys=()), by=[])) == [
        (8, 2.75, 4.5, 6.25, 1, 7, 1)
    ]


def test_net_load_is_null_when_solar_radiation_is_always_zero(spark):
    rows = [
        (1, hour(0), 0.0, 5.0, 300.0),
        (1, hour(1), 800.0, 10.0, 300.0),
        (2, hour(0), 0.0, 5.0, 300.0),
    ]
    schema = "geo_id bigint, ts timestamp, solar_radiation double, wind_speed_100m double, demand_hourly_mean double"
    result = with_net_load(frame(spark, schema, rows))
    expected = [(1, 0.5, 200), (1, 2, 100), (2, None, None)]
    assert (
        collect_sorted_rows(
            result, "geo_id", "renewable_potential_proxy", "net_load_proxy"
        )
        == expected
    )


def test_fitted_scales_apply_to_new_rows(spark):
    scales = fit_scales(
        make_prices_df(spark, {0: 1.0, 1: 3.0, 2: None}), ["price"], keys=()
    )
    scaled_df = apply_scales(
        make_prices_df(spark, {5: 6.0, 6: None}), scales, ["price"], keys=()
    )
    assert collect_sorted_rows(scaled_df) == [(hour(5), 4), (hour(6), None)]
