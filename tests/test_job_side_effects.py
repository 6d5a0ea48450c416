"""Tests for the outputs that jobs write and their behavior on reruns."""

from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest

from tests import odd_market
from tests.helpers import (
    assert_same_rows,
    hour,
    append_input_file,
    collect_sorted_rows,
    read_output_table,
)
from tests.odd_market import AS_OF, make_indicator_entry
from wattloom.errors import BadTimestampError, EmptyInputError
from wattloom.plans import frames, linear, monitoring, reports, upkeep
from wattloom.sources import loads, schemas
from wattloom.sources.inputs import read_input


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_import_into_data_dir_preserves_existing_rows(spark, tmp_path):
    existing_rows = [(1, 1, hour(0), 5.0), (2, 1, hour(0), 6.0), (3, 2, hour(900), 7.0)]
    append_input_file(tmp_path, schemas.PRICES, existing_rows)
    append_input_file(
        tmp_path,
        schemas.TEXT_SERIES,
        [(i, "energy_prices", 1, hour(i).isoformat(), 8.0) for i in (0, 1)],
    )
    upkeep.import_text_series(spark, tmp_path, tmp_path)
    *preserved_rows, inserted_row = collect_sorted_rows(
        read_input(spark, tmp_path, schemas.PRICES)
    )
    assert (preserved_rows, inserted_row[1:]) == (existing_rows, (1, hour(1), 8.0))


def test_rerun_logs_late_arriving_area_once_and_returns_logged_forecasts(
    spark, tmp_path
):
    append_input_file(
        tmp_path, schemas.FORECAST_LOG, [(1, AS_OF, hour(40), 0.0, hour(39), 1)]
    )
    append_input_file(
        tmp_path, schemas.PRICES, [(100 + i, 1, hour(i), 5.0) for i in range(40)]
    )
    linear.ridge_forecast(spark, tmp_path, tmp_path)
    append_input_file(
        tmp_path,
        schemas.PRICES,
        [(0, 1, hour(20), 90.0), *((200 + i, 2, hour(i), 7.0) for i in range(40))],
    )
    for _ in range(2):
        forecast_df = linear.ridge_forecast(spark, tmp_path, tmp_path)
    assert (
        collect_sorted_rows(
            forecast_df.selectExpr("geo_id", "round(predicted_price, 6)")
        )
        == [(1, 5)] * 24 + [(2, 7)] * 24
    )
    log_df = read_input(spark, tmp_path, schemas.FORECAST_LOG)
    assert log_df.count() == 49
    assert_same_rows(
        log_df.where("predicted_price > 0").select(forecast_df.columns), forecast_df
    )


@pytest.mark.parametrize("job", [upkeep.import_text_series])
def test_merge_is_idempotent(spark, odd_dir, tmp_path, job):
    first_df, second_df = (job(spark, odd_dir, tmp_path) for _ in range(2))
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())


def test_sort_by_time_output_is_sorted_on_disk(spark, sample_dir, tmp_path, block_rows):
    block_rows(6000)
    upkeep.sort_by_time(spark, sample_dir, tmp_path)
    output_pdf = pd.concat(map(pd.read_parquet, sorted(tmp_path.rglob("*.parquet"))))
    assert output_pdf.set_index(["geo_id", "pos"]).index.is_monotonic_increasing


def test_null_timestamps_are_quarantined_and_raise_in_strict_mode(
    spark, odd_dir, tmp_path
):
    with pytest.raises(BadTimestampError, match="energy_demand has 3 rows"):
        frames.training_frame(spark, odd_dir, tmp_path, strict=True)
    assert read_output_table(spark, tmp_path, "energy_demand_without_time").count() == 3


def test_unparseable_timestamps_are_quarantined_unchanged_and_raise_in_strict_mode(
    spark, odd_dir, tmp_path
):
    with pytest.raises(BadTimestampError, match="20 in energy_prices"):
        upkeep.validate_timestamps(spark, odd_dir, tmp_path, strict=True)
    quarantined = [
        ts_text
        for _, ts_text in collect_sorted_rows(
            read_output_table(spark, tmp_path, "unreadable_times"), "row_id", "ts_text"
        )
    ]
    assert quarantined == [
        *odd_market.EDGE_CASE_TIMESTAMP_STRINGS[:20],
        "2024-03-01 10:00-33:30",
    ]


def test_validate_timestamps_raises_on_empty_input(spark, tmp_path):
    append_input_file(tmp_path, schemas.TEXT_SERIES, [])
    with pytest.raises(EmptyInputError):
        upkeep.validate_timestamps(spark, tmp_path)


def test_serving_table_upsert_is_order_independent(spark, tmp_path):
    earlier_run = [(1, hour(0), hour(h), 1.0, hour(0), h) for h in (1, 2, 3)]
    partial_run = [
        (1, hour(0) + timedelta(minutes=5), hour(h), price, hour(0), h)
        for h, price in ((1, 2.0), (2, None))
    ]
    for name, run in (("a", partial_run), ("b", earlier_run), ("c", partial_run)):
        append_input_file(tmp_path / name, schemas.FORECAST_LOG, run)
        serving_df = monitoring.latest_forecasts(
            spark, tmp_path / name, tmp_path / "out"
        )
    assert collect_sorted_rows(serving_df, "h", "predicted_price") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_rerun_overwrites_dashboard_tables(spark, odd_dir, tmp_path):
    for year in (2024, 2021):
        reports.dashboard_reports(spark, odd_dir, tmp_path, year)
    chart_tables = {
        "hourly_profile",
        "week_profile",
        "daily_profile",
        "tariff_box",
        "dow_box",
        "candles",
    }
    assert {path.name for path in tmp_path.iterdir()} == chart_tables | {
        "market_quality",
        "missing_hours",
    }
    assert {
        day.year
        for (day,) in collect_sorted_rows(
            read_output_table(spark, tmp_path, "candles"), "local_date"
        )
    } == {2021}
    assert (
        read_output_table(spark, tmp_path, "market_quality")
        .where("duplicate_rows > 0 AND null_cells > 0")
        .count()
        > 0
    )
