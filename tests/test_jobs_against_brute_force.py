"""Brute-force checks for jobs with no SQL reference, on the edge-case data with its skewed area split into blocks."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    hour,
    append_input_file,
    parse_local_time,
    run_sql,
    to_pandas,
    read_output_table,
)
from tests.odd_market import AS_OF
from wattloom.market import HORIZON
from wattloom.plans import common_sql, features, linear, reports
from wattloom.sources import schemas
from wattloom.sources.inputs import read_raw

RIDGE_INPUTS = ["trend", *(f"s_{j}" for j in range(2, 25))]


@pytest.fixture(autouse=True)
def small_blocks(block_rows):
    block_rows(250)


@pytest.fixture(scope="module")
def prices(odd_dir):
    return to_pandas(
        run_sql(f"SELECT * FROM {common_sql.DEDUPED_PRICES}", odd_dir), "geo_id", "ts"
    )


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-8, atol=1e-7
    )


def test_ridge_coefficients(spark, odd_dir, prices):
    result = to_pandas(linear.ridge_direct(spark, odd_dir), "geo_id")
    areas = brute_force.build_area_series(prices)
    assert set(result.geo_id) == set(areas)
    for geo_id, coefficients in result.groupby("geo_id"):
        area = areas[geo_id]
        by_term = coefficients.pivot(index="term", columns="h", values="coefficient")
        assert_close(
            by_term.loc[["intercept", *RIDGE_INPUTS]], area.ridge(area.origins)[0]
        )
        assert set(coefficients.n_origins) == {len(area.origins)}


def test_out_of_fold_predictions(spark, odd_dir, prices):
    result = to_pandas(linear.oof_predictions(spark, odd_dir), "geo_id", "ts")
    expected_keys, expected_values = [], []
    for geo_id, area in brute_force.build_area_series(prices).items():
        for fold, train, test in area.folds():
            expected_keys += [(geo_id, ts, fold) for ts in area.rows.ts[test]]
            expected_values.append(
                np.hstack([area.ridge(train)[1][test], area.targets[test]])
            )
    assert list(zip(result.geo_id, result.ts, result.block)) == expected_keys
    assert_close(result.iloc[:, 3:], np.vstack(expected_values))


def test_ridge_handles_six_origins_years_after_first_row(spark, tmp_path):
    rows = [
        (0, 1, hour(-40_000), 1.0),
        *((i + 1, 1, hour(i), None if i == 0 else i % 7 * 11.1) for i in range(30)),
    ]
    append_input_file(tmp_path, schemas.PRICES, rows)
    area = brute_force.AreaSeries(
        to_pandas(run_sql("SELECT * FROM energy_prices", tmp_path), "ts")
    )
    expected = np.vstack(
        [area.ridge(train)[1][test] for _, train, test in area.folds()]
    )
    assert_close(
        to_pandas(linear.oof_predictions(spark, tmp_path), "ts").filter(like="m1_pred"),
        expected,
    )


@pytest.mark.parametrize("gap", [0, HORIZON])
def test_ridge_backtest(spark, odd_dir, prices, gap):
    expected = []
    for geo_id, area in brute_force.build_area_series(prices).items():
        for fold, train, test in area.folds(gap):
            errors = area.ridge(train)[1][test] - area.targets[test]
            expected.append(
                (
                    geo_id,
                    fold,
                    len(train),
                    len(test),
                    brute_force.mean_rmse(errors),
                    np.abs(errors).mean(),
                )
            )
    scores = pd.DataFrame(expected)
    means = scores.groupby(0)[[4, 5]].transform("mean")
    assert_close(
        to_pandas(linear.ridge_backtest(spark, odd_dir, gap), "geo_id", "fold"),
        np.hstack([scores, means]),
    )


def test_ridge_forecast_is_logged_once_and_preserves_earlier_runs(
    spark, odd_dir, prices, tmp_path
):
    for _ in range(2):
        forecast_df = linear.ridge_forecast(spark, odd_dir, tmp_path)
    result = to_pandas(forecast_df, "geo_id", "h")
    areas = brute_force.build_area_series(prices)
    assert set(result.geo_id) == set(areas)
    assert set(result.execution_timestamp) == {AS_OF}
    assert (
        result.forecast_timestamp - result.origin_ts == pd.to_timedelta(result.h, "h")
    ).all()
    for geo_id, rows in result.groupby("geo_id"):
        area = areas[geo_id]
        origin_idx = area.rows.price.last_valid_index()
        assert set(rows.origin_ts) == {area.rows.ts[origin_idx]}
        assert_close(rows.predicted_price, area.ridge(area.origins)[1][origin_idx])
    log_df = read_output_table(spark, tmp_path, "forecast_log").drop("logged_by")
    previous_log_df = read_raw(spark, odd_dir, schemas.FORECAST_LOG)
    assert previous_log_df.exceptAll(log_df).count() == 0
    assert_same_rows(
        log_df.exceptAll(previous_log_df).select(forecast_df.columns), forecast_df
    )


def test_independent_terms_match_matrix_rank(spark, tmp_path):
    # Each span is (start, elapsed hours, wall-clock hours covered).
    spans = [
        ("2024-01-08 05:00", hours - 1, hours) for hours in (1, 2, 3, 24, 25, 26, 500)
    ]
    spans += [("2024-03-31 00:00", 5, 7), ("2024-10-27 00:00", 5, 5)]
    endpoints = [
        (area, hour(offset, parse_local_time(start)))
        for area, (start, hours, _) in enumerate(spans)
        for offset in (0, hours)
    ]
    append_input_file(
        tmp_path,
        schemas.PRICES,
        [(row_id, *endpoint, None) for row_id, endpoint in enumerate(endpoints)],
    )
    result = to_pandas(features.independent_terms(spark, tmp_path), "geo_id", "pos")
    for area, (start, _, length) in enumerate(spans):
        step = np.arange(length)
        fourier_terms = [
            trig_fn(2 * np.pi * k * (step + int(start[11:13])) / 24)
            for k in (1, 2, 3)
            for trig_fn in (np.sin, np.cos)
        ]
        design_matrix = np.column_stack(
            [
                np.ones(length),
                step + 1,
                *(step % 24 == j for j in range(1, 24)),
                *fourier_terms,
            ]
        )
        ranks = [
            0,
            *(
                np.linalg.matrix_rank(design_matrix[:, :count], tol=1e-8)
                for count in range(1, 32)
            ),
        ]
        assert list(result.kept[result.geo_id == area]) == list(np.diff(ranks) == 1)
        assert set(result.n_kept[result.geo_id == area]) == {ranks[-1]}


def test_approx_rolling_median(spark, odd_dir, prices):
    result = to_pandas(features.approx_rolling_median(spark, odd_dir), "geo_id", "ts")
    assert result.is_full.any()
    assert (result.is_full == result.approx_median.notna()).all()
    for _, rows in prices.groupby("geo_id"):
        for position, row_idx in enumerate(rows.index):
            window = np.sort(
                rows.price.iloc[max(position - 336, 0) : position].dropna()
            )
            assert result.is_full[row_idx] == (len(window) == 336)
            assert (
                len(window) < 336
                or window[151] <= result.approx_median[row_idx] <= window[184]
            )


@pytest.mark.parametrize(
    ("job", "source", "group", "measure", "rank_error"),
    [
        (
            reports.approx_demand_quartiles,
            common_sql.DEMAND,
            ["geo_id", "hour"],
            "demand_value",
            0.01,
        ),
        (
            reports.approx_tariff_quartiles,
            common_sql.DEDUPED_PRICES,
            ["year", "tariff_period"],
            "price",
            0.001,
        ),
    ],
    ids=["demand", "tariff"],
)
@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_quartiles(
    spark, request, folder, job, source, group, measure, rank_error
):
    data_dir = request.getfixturevalue(folder)
    readings_sql = f"SELECT * FROM {common_sql.with_calendar(source)} WHERE ts IS NOT NULL AND {measure} IS NOT NULL"
    groups = to_pandas(run_sql(readings_sql, data_dir), measure).groupby(group)[measure]
    result = to_pandas(job(spark, data_dir), *group)
    for (key, values), actual in zip(
        groups, result.itertuples(index=False), strict=True
    ):
        assert (*actual[: len(group)], actual.n) == (*key, len(values))
        if "lowest" in result:
            assert (actual.lowest, actual.highest) == (values.min(), values.max())
        for quantile, estimate in (
            (0.25, actual.q1),
            (0.5, actual.median),
            (0.75, actual.q3),
        ):
            ranks = np.flatnonzero(values.to_numpy() == estimate) + 1
            assert (
                np.abs(ranks - quantile * actual.n).min() <= rank_error * actual.n + 1
            )
