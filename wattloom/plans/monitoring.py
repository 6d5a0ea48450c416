"""Jobs that monitor the forecaster in production and serve its predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lead,
    month,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    year,
)

from wattloom.functions.clock import local_date
from wattloom.market import AREA, DEFAULT_AS_OF, HORIZON, MODEL_MAX_AGE
from wattloom.models.ledger import (
    logged_predictions,
    model_ages,
    newest_predictions,
    with_price_at,
)
from wattloom.models.metrics import mae, mean_over_horizons, rmse
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.series import Series
from wattloom.operators.windows import forward_fill_feature
from wattloom.scratch import checkpoint
from wattloom.sources import schemas
from wattloom.sources.inputs import read_input
from wattloom.sources.schemas import TableSpec
from wattloom.sources.tables import Warehouse

LATEST_FORECASTS = TableSpec(
    "latest_forecasts",
    "geo_id bigint, forecast_timestamp timestamp, execution_timestamp timestamp, h int, predicted_price double",
    "forecast_timestamp",
)


def stale_models(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the model age for each area with prices, flagging models that are missing or over a week old."""
    areas_df = read_input(spark, data_dir, schemas.PRICES).select(*AREA).distinct()
    ages_df = model_ages(
        areas_df, read_input(spark, data_dir, schemas.MODEL_REGISTRY), as_of
    )
    return ages_df.selectExpr(
        *AREA, "trained_at AS last_trained_at", "age_days", "is_stale"
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE of logged forecasts per area and month, using the same method as the backtest."""
    origin_date = local_date("origin_ts")
    error = expr("predicted_price - actual")
    forecasts_df = _read_forecasts_with_actuals(
        spark, data_dir, actual="forecast_timestamp"
    )
    with_month_df = forecasts_df.withColumns(
        {"year": year(origin_date), "month": month(origin_date)}
    )
    return mean_over_horizons(
        with_month_df,
        [*AREA, "year", "month"],
        {"rmse": rmse(error), "mae": mae(error)},
    )


def forecast_skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per horizon across all areas, and skill against a naive forecast of the origin price."""
    error = expr("predicted_price - actual")
    forecasts_df = _read_forecasts_with_actuals(
        spark, data_dir, actual="forecast_timestamp", naive="origin_ts"
    )
    metrics_df = forecasts_df.groupBy("h").agg(
        count("*").alias("n"),
        avg(error).alias("bias"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        rmse(expr("naive - actual")).alias("naive_rmse"),
    )
    return metrics_df.withColumn("skill", 1 - try_divide("rmse", "naive_rmse"))


def latest_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest logged prediction for each area and hour into the serving table, and return the table.

    The merge is idempotent, and runs can be merged in any order.
    """
    table = Warehouse(spark, out_dir).table(LATEST_FORECASTS)
    table.merge(
        read_input(spark, data_dir, schemas.FORECAST_LOG).drop("origin_ts"),
        newest_predictions,
    )
    return table.read()


def forecast_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the forecast log per area and day for missing or incomplete runs, duplicates and stale models.

    Returns one row per local date from each area's first forecast origin to its last. Each row counts total runs,
    complete runs (all 24 prices), stale runs (latest model missing or over a week old) and duplicate log rows.
    """
    log_df = read_input(spark, data_dir, schemas.FORECAST_LOG)
    horizon_bit = expr(
        f"IF(predicted_price IS NOT NULL AND h BETWEEN 1 AND {HORIZON}, shiftleft(1L, h), 0)"
    )
    runs_df = (
        log_df.groupBy(*log_df.columns)
        .count()
        .groupBy(*AREA, "origin_ts", col("execution_timestamp").alias("ts"))
        .agg(
            (bit_count(bit_or(horizon_bit)) == HORIZON).alias("complete"),
            expr("sum(count - 1) AS surplus"),
        )
    )
    model_age_us = unix_micros("ts") - unix_micros("model_trained_at")
    runs_with_model_df = _with_last_training_time(
        runs_df, read_input(spark, data_dir, schemas.MODEL_REGISTRY)
    )
    daily_df = runs_with_model_df.groupBy(
        *AREA, local_date("origin_ts").alias("local_date")
    ).agg(
        count("*").alias("n_runs"),
        count_if("complete").alias("n_complete"),
        count_if(
            model_age_us.isNull() | (model_age_us > MODEL_MAX_AGE.total_seconds() * 1e6)
        ).alias("n_stale"),
        F.sum("surplus").alias("duplicate_rows"),
        F.max("model_trained_at").alias("model_trained_at"),
    )
    next_date = lead("local_date").over(Window.partitionBy(*AREA).orderBy("local_date"))
    date_ranges_df = daily_df.withColumn(
        "through", coalesce(date_sub(next_date, 1), "local_date")
    )
    all_dates_df = date_ranges_df.withColumn(
        "day", explode(sequence("local_date", "through"))
    )
    count_columns = ("n_runs", "n_complete", "n_stale", "duplicate_rows")
    return all_dates_df.selectExpr(
        *AREA,
        "day AS local_date",
        *(f"IF(day = local_date, {name}, 0) AS {name}" for name in count_columns),
        "IF(day = local_date, model_trained_at, NULL) AS model_trained_at",
    )


def _with_last_training_time(runs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the latest training time at or before each run's `ts` (an as-of join via union and forward fill)."""
    trainings_df = registry_df.dropna().selectExpr(
        *AREA, "trained_at AS ts", "double(unix_micros(trained_at)) AS trained"
    )
    events_df = runs_df.unionByName(trainings_df.distinct(), allowMissingColumns=True)
    event_series = Series.of(
        checkpoint(events_df.withColumn("is_run", col("trained").isNull())),
        order=["ts", "is_run"],
    )
    filled_runs_df = event_series.with_features(
        [forward_fill_feature("trained", "latest")]
    ).frame.filter("is_run")
    return filled_runs_df.withColumn(
        "model_trained_at", timestamp_micros(col("latest").cast("long"))
    )


def _read_forecasts_with_actuals(
    spark: SparkSession, data_dir: str, **time_columns: str
) -> DataFrame:
    """Join logged predictions to actual prices. `time_columns` maps each output column to its timestamp join key."""
    prices_df = deduplicate_by_timestamp(read_input(spark, data_dir, schemas.PRICES))
    forecasts_df = logged_predictions(read_input(spark, data_dir, schemas.FORECAST_LOG))
    for output_column, time_column in time_columns.items():
        forecasts_df = with_price_at(
            forecasts_df, prices_df, time_column, output_column
        )
    return forecasts_df
