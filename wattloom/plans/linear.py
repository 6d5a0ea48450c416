"""Jobs for the linear stage, a price-only model that serves as the baseline for the full forecaster."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from wattloom.functions.terms import build_trend
from wattloom.market import AREA, DEFAULT_AS_OF, HORIZON
from wattloom.models.ledger import log_once, log_rows
from wattloom.models.linear import (
    Calibration,
    CalibrationModel,
    HourlyMean,
    SeasonalRidge,
)
from wattloom.models.metrics import fold_scores, per_horizon
from wattloom.models.protocol import FIRST_STAGE_OUTPUT, Learner
from wattloom.models.stacking import Stack, out_of_fold
from wattloom.operators.folds import origins
from wattloom.operators.series import Series
from wattloom.scratch import checkpoint
from wattloom.sources import schemas
from wattloom.sources.inputs import read_input
from wattloom.sources.tables import Warehouse


def ridge_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on trend and hour of day for each area and horizon, and return the coefficients."""
    return SeasonalRidge().coefficients(
        origins(_read_price_series(spark, data_dir)).frame
    )


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold ridge predictions and targets for each time block, training only on earlier blocks."""
    predictions_df = out_of_fold(
        SeasonalRidge(), _checkpoint_origins(_read_price_series(spark, data_dir))
    )
    return predictions_df.selectExpr(
        *AREA,
        "ts",
        "block",
        *(
            f"{FIRST_STAGE_OUTPUT}[{i}] AS {FIRST_STAGE_OUTPUT}_price_h{i + 1}"
            for i in range(HORIZON)
        ),
        *(f"target[{i}] AS price_h{i + 1}" for i in range(HORIZON)),
    )


def ridge_backtest(spark: SparkSession, data_dir: str, gap: int = 0) -> DataFrame:
    """Compute ridge error metrics on five expanding-window folds, with an optional `gap` before each test block."""
    predictions_df = out_of_fold(
        SeasonalRidge(),
        _checkpoint_origins(_read_price_series(spark, data_dir)),
        gap=gap,
    )
    return fold_scores(
        predictions_df.withColumnRenamed("block", "fold"), FIRST_STAGE_OUTPUT
    ).drop("test_start")


def ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast the 24 hours after each area's last price with only the ridge model, and log them idempotently."""
    prices = _read_price_series(spark, data_dir)
    model = SeasonalRidge().fit(origins(prices).frame)
    predictions_df = model.predict(
        _get_latest_rows(prices.frame.filter("price IS NOT NULL")), "prediction"
    )
    return log_once(
        Warehouse(spark, out_dir),
        data_dir,
        log_rows(predictions_df, "prediction", as_of),
        "ridge",
        as_of,
        as_of,
    )


def stacked_custom(
    spark: SparkSession,
    data_dir: str,
    first: Learner = HourlyMean(),
    second: Learner = Calibration(),
) -> DataFrame:
    """Fit a stack of any two learners on prices only and forecast from each area's latest row.

    If the second stage is a linear calibration, the output also includes its slope and intercept.
    """
    prices = _read_price_series(spark, data_dir)
    model, _ = Stack(first, second).fit(_checkpoint_origins(prices))
    predictions_df = model.predict(_get_latest_rows(prices.frame), "predicted_price")
    output_columns = [FIRST_STAGE_OUTPUT, "predicted_price"]
    if isinstance(model.second, CalibrationModel):
        predictions_df, output_columns = predictions_df.join(
            model.second.table, list(AREA)
        ), ["slope", "intercept", *output_columns]
    return per_horizon(predictions_df, AREA, {name: name for name in output_columns})


def _read_price_series(spark: SparkSession, data_dir: str) -> Series:
    """Read each area's price series and add the `trend` column."""
    prices = Series.stored(read_input(spark, data_dir, schemas.PRICES))
    prices_with_start = prices.with_totals({"first_ts": F.min("ts")})
    return prices_with_start.transform(
        lambda df: df.withColumn("trend", build_trend()).drop("first_ts")
    )


def _checkpoint_origins(prices: Series) -> DataFrame:
    return checkpoint(origins(prices).numbered().frame)


def _get_latest_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*AREA).agg(
        F.max("ts").alias("ts"), max_by("trend", "ts").alias("trend")
    )
