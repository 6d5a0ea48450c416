"""Feature engineering jobs that build model features and targets from the stored time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, posexplode

from wattloom.functions import terms
from wattloom.functions.calendar import build_calendar_fields, build_regime_flags
from wattloom.functions.clock import to_local_hour, to_local_epoch_hour
from wattloom.market import AREA, HORIZON, WEATHER_MEASURES
from wattloom.models.features import (
    APPLIED_STATE,
    FEATURE_COLUMNS,
    HISTORY_FEATURES,
    apply_state,
    learn_state,
    with_row_features,
)
from wattloom.operators import folds, windows
from wattloom.operators.assemble import build_market_hours, join_hourly_demand
from wattloom.operators.enrich import with_holidays, with_tariff
from wattloom.operators.grid import get_time_bounds
from wattloom.operators.scaling import apply_scales, fit_scales
from wattloom.operators.series import Series
from wattloom.plans.frames import resample_mean
from wattloom.scratch import checkpoint
from wattloom.session import run_concurrently
from wattloom.sources import schemas
from wattloom.sources.inputs import read_holidays, read_input, read_market_inputs
from wattloom.sources.tables import Warehouse

FORTNIGHT_ROWS = 336
MEDIAN_RANK_ERROR = 16


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local year, month, weekday, ISO week, day, hour and weekend flag for each price row."""
    return _read_price_timestamps(spark, data_dir).withColumns(build_calendar_fields())


def regime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the market regimes that each price row falls into."""
    return _read_price_timestamps(spark, data_dir).withColumns(build_regime_flags())


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national holiday flag and holiday name for each price row's local date."""
    return with_holidays(
        _read_price_timestamps(spark, data_dir), read_holidays(spark, data_dir)
    )


def tariff_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price row's time-of-use tariff period, using the scheme in effect on its date."""
    tariff_df = with_tariff(
        _read_price_timestamps(spark, data_dir), read_holidays(spark, data_dir)
    )
    return tariff_df.select("row_id", *AREA, "ts", "tariff_period")


def net_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable potential and net load proxies for each hour of weather data."""
    weather = Series.stored(read_input(spark, data_dir, schemas.WEATHER)).with_totals(
        terms.build_weather_max_aggs()
    )
    hourly_df = join_hourly_demand(
        weather.frame, read_input(spark, data_dir, schemas.DEMAND)
    )
    return hourly_df.withColumns(terms.build_net_load_fields()).select(
        *AREA, "ts", "demand_hourly_mean", *terms.NET_LOAD_FIELDS
    )


def deterministic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the constant, trend, hour indicator and daily Fourier terms for each area and price timestamp."""
    timestamps_df = (
        Series.stored(_read_price_timestamps(spark, data_dir))
        .with_totals({"first_ts": F.min("ts")})
        .frame
    )
    trend_df = timestamps_df.withColumns(
        {"trend": terms.build_trend(), "hour": to_local_hour()}
    )
    terms_df = trend_df.withColumns(
        terms.build_level_terms() | terms.build_fourier_terms(col("hour"))
    )
    return terms_df.select(*AREA, "ts", *terms.LINEAR_TERMS, *terms.FOURIER_TERMS)


def independent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the deterministic terms that are linearly independent of earlier terms on each area's full hourly grid.

    No rank test is needed. Each hour indicator is the first term to distinguish its row, so the leading
    terms are independent until their count reaches the grid's row count. The Fourier terms depend only
    on the hour of day, which the constant and the indicators already span.
    """
    grid_size = to_local_epoch_hour("last_ts") - to_local_epoch_hour("first_ts") + 1
    rank = least(grid_size, lit(len(terms.LINEAR_TERMS))).cast("int")
    candidates = posexplode(lit([*terms.LINEAR_TERMS, *terms.FOURIER_TERMS])).alias(
        "index", "term"
    )
    terms_df = get_time_bounds(_read_price_timestamps(spark, data_dir)).select(
        *AREA, rank.alias("n_kept"), candidates
    )
    return terms_df.selectExpr(
        *AREA, "term", "index + 1 AS pos", "index < n_kept AS kept", "n_kept"
    )


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert weather measures to z-scores per area, saving the scaling parameters to `weather_scales` for reuse."""
    weather_df = read_input(spark, data_dir, schemas.WEATHER)
    scales_df = Warehouse(spark, out_dir).publish(
        "weather_scales", fit_scales(weather_df, WEATHER_MEASURES)
    )
    return apply_scales(weather_df, scales_df, WEATHER_MEASURES)


def fit_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the per-area state needed to reproduce features at scoring time, and save it to `feature_state`."""
    state_df = learn_state(build_market_hours(*read_market_inputs(spark, data_dir)))
    return Warehouse(spark, out_dir).publish("feature_state", state_df)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 267 forecaster features for each market hour, excluding the current row's price."""
    market_df = checkpoint(build_market_hours(*read_market_inputs(spark, data_dir)))
    fitted_state_df = learn_state(market_df).select(*AREA, *APPLIED_STATE)
    series, state_df = run_concurrently(
        spark, lambda: Series.of(market_df), lambda: checkpoint(fitted_state_df)
    )
    features_df = (
        series.transform(lambda df: apply_state(df, state_df))
        .with_features(HISTORY_FEATURES)
        .frame
    )
    # Add the calendar columns last, as they would more than triple the row size during the sort and shuffle.
    return with_row_features(features_df, read_holidays(spark, data_dir)).selectExpr(
        *AREA, "ts", *FEATURE_COLUMNS
    )


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price lags at nine offsets, shifted by one row to avoid leaking the current price."""
    return _compute_price_features(spark, data_dir, windows.lag_features("price"))


def diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price differences at nine offsets, lagged by one row."""
    return _compute_price_features(spark, data_dir, windows.diff_features("price"))


def ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages of all earlier prices, with spans of 24, 168 and 336 rows."""
    return _compute_price_features(spark, data_dir, windows.ewma_features("price"))


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rolling median price over the preceding 24, 168 and 336 rows."""
    return _compute_price_features(
        spark, data_dir, windows.rolling_median_features("price")
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of price over the preceding 24, 168 and 336 rows."""
    return _compute_price_features(
        spark, data_dir, windows.rolling_std_features("price")
    )


def approx_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 336-row rolling median to within 16 ranks, evaluating only one window in 33."""
    median_feature = windows.ApproxRollingMedian(
        "approx_median", "price", 1, FORTNIGHT_ROWS, rank_error=MEDIAN_RANK_ERROR
    )
    median_df = _compute_price_features(spark, data_dir, [median_feature])
    return median_df.selectExpr(
        *AREA, "ts", "approx_median IS NOT NULL AS is_full", "approx_median"
    )


def long_series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, rolling and EWMA features on the raw demand series, which can be very long."""
    features = [
        windows.Lag("lag_336", "demand_value", shift=FORTNIGHT_ROWS + 1),
        windows.RollingMedian("median_24", "demand_value", shift=1, size=24),
        windows.RollingStd("std_24", "demand_value", shift=1, size=24),
        windows.ExponentialMean(
            "ewma_336", "demand_value", shift=1, span=FORTNIGHT_ROWS
        ),
    ]
    return (
        Series.stored(read_input(spark, data_dir, schemas.DEMAND))
        .with_features(features)
        .frame.drop("demand_value")
    )


def hour_aligned_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and targets on a dense hourly grid, so row offsets equal elapsed hours even across gaps."""
    hourly_df = resample_mean(spark, data_dir)
    return (
        Series.of(hourly_df)
        .with_features(
            windows.lag_features("price") + windows.targets("price", [1, HORIZON])
        )
        .frame
    )


def direct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 24 prices as targets for each row with at least 24 later rows in its series."""
    return folds.with_targets(
        Series.stored(read_input(spark, data_dir, schemas.PRICES))
    ).frame.drop("price")


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price series into five expanding-window folds with equal-sized test blocks."""
    return folds.with_fold_blocks(
        Series.stored(_read_price_timestamps(spark, data_dir)).numbered().frame
    ).drop("series_rows")


def _read_price_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, schemas.PRICES).drop("price")


def _compute_price_features(
    spark: SparkSession, data_dir: str, features: Sequence[windows.Feature]
) -> DataFrame:
    return (
        Series.stored(read_input(spark, data_dir, schemas.PRICES))
        .with_features(features)
        .frame.drop("price")
    )
