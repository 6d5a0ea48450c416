"""Streaming jobs that process incoming prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, trunc

from wattloom.functions.clock import floor_to_hour, local_date
from wattloom.market import AREA
from wattloom.models.ledger import logged_predictions, with_price_at
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.exponential import (
    EwmaSummary,
    accumulate_segments,
    summarize_segments,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.operators.series import Series
from wattloom.operators.summaries import compute_candles, daily_period
from wattloom.operators.windows import WINDOW_SIZES
from wattloom.scratch import checkpoint
from wattloom.session import run_concurrently
from wattloom.sources import schemas
from wattloom.sources.inputs import read_input, stream_input
from wattloom.sources.schemas import TableSpec, double_columns_ddl
from wattloom.sources.tables import Batch, PartitionBounds, Warehouse
from wattloom.streaming.runner import Arrivals, Pace, run_stream

EWMA_COLUMNS = tuple(f"ewma_{span}" for span in WINDOW_SIZES)

LONGEST_DAY_HOURS = 25
LONGEST_MONTH_HOURS = 31 * 24 + 1

DAILY_CANDLES = TableSpec(
    "daily_candles",
    "geo_id bigint, local_date date, open double, high double, low double, close double, n bigint",
    "local_date",
    revised_by=(*AREA, "local_date"),
)
PRICE_STATE = TableSpec(
    "price_state",
    f"geo_id bigint, n_rows bigint, last_ts timestamp, {double_columns_ddl(EWMA_COLUMNS)}",
    revised_by=AREA,
)
PRICE_SEGMENTS = TableSpec(
    "price_state_stretches",
    "geo_id bigint, month date, block bigint, ts timestamp, n_rows bigint, summary array<array<double>>",
    revised_by=(*AREA, "month"),
)
PRICE_WATERMARKS = TableSpec(
    "price_marks",
    "geo_id bigint, mark timestamp, n_accepted bigint, n_skipped bigint, lost_hours bigint",
    revised_by=AREA,
)
FORECAST_ERRORS = TableSpec(
    "forecast_errors",
    "geo_id bigint, h int, n bigint, rmse double, mae double",
    revised_by=AREA,
)
MONTHLY_ERRORS = TableSpec(
    "forecast_errors_by_month",
    "geo_id bigint, month date, h int, n bigint, squared double, absolute double",
    revised_by=(*AREA, "month"),
)


def stream_daily_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily OHLC candles, recomputing a day whenever a row for it arrives, however late."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(DAILY_CANDLES)
    price_history = Arrivals(warehouse, "daily_candles_prices", schemas.PRICES)

    def update_candles(batch_df: DataFrame, batch: Batch) -> None:
        days, prices, _ = price_history.add_and_revisit(
            batch_df, batch, daily_period(), LONGEST_DAY_HOURS
        )
        table.revise(
            compute_candles(deduplicate_by_timestamp(prices), col("local_date")),
            scope=days,
        )

    run_stream(
        _read_price_stream(spark, data_dir, pace),
        update_candles,
        warehouse,
        DAILY_CANDLES.name,
        pace,
    )
    return table.read()


def stream_price_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain price EWMAs per area, so that scoring does not need a long history.

    Each area and month is stored as compact segment summaries. A late row only requires summarizing its
    month again and combining the area's summaries, which avoids replaying the full series.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(PRICE_STATE)
    segments_table = warehouse.table(PRICE_SEGMENTS)
    price_history = Arrivals(warehouse, "price_state_prices", schemas.PRICES)

    def update_state(batch_df: DataFrame, batch: Batch) -> None:
        months, prices, bounds = price_history.add_and_revisit(
            batch_df, batch, _local_month(), LONGEST_MONTH_HOURS
        )
        blocks = Series.stored(prices, months.columns).in_blocks()
        ewma_specs = [("price", span) for span in WINDOW_SIZES]
        segments_table.revise(
            summarize_segments(blocks, [*months.columns, "block"], "ts", ewma_specs)
        )

        area_segments = (
            segments_table.read()
            .filter(bounds.covers_area())
            .join(months, list(AREA), "left_semi")
        )
        table.revise(_compute_price_state(area_segments))

    run_stream(
        _read_price_stream(spark, data_dir, pace),
        update_state,
        warehouse,
        PRICE_STATE.name,
        pace,
    )
    return table.read()


def stream_high_water_mark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Accept a price only if its hour is after the area's high watermark, and track skipped rows.

    Each area's rows must arrive in `row_id` order. They are written to `accepted_prices` or `skipped_prices`.
    Returns each area's watermark, accepted and skipped counts, and the number of hours with only skipped rows.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(PRICE_WATERMARKS)
    accepted, skipped = (
        Arrivals(warehouse, name, schemas.PRICES)
        for name in ("accepted_prices", "skipped_prices")
    )

    def update_watermarks(batch_df: DataFrame, batch: Batch) -> None:
        if table.includes(batch):
            return
        bounds = PartitionBounds.of(batch_df, margin_hours=1)
        watermarks = table.read().filter(bounds.covers_area())
        flagged_hours = checkpoint(_flag_accepted_hours(batch_df, watermarks))
        previous_prices = accepted.before(batch, bounds).union(
            skipped.before(batch, bounds)
        )
        accepted_ids = (
            broadcast_if_small(flagged_hours).filter("accepted").select("row_id")
        )
        run_concurrently(
            spark,
            lambda: accepted.add(
                batch_df.join(accepted_ids, "row_id", "left_semi"), batch
            ),
            lambda: skipped.add(
                batch_df.join(accepted_ids, "row_id", "left_anti"), batch
            ),
        )
        # Commit the watermarks last, so a batch replayed after a restart accepts and skips the same rows.
        affected_watermarks = watermarks.join(
            flagged_hours.select(*AREA).distinct(), list(AREA), "left_semi"
        )
        table.revise(
            _advance_watermarks(affected_watermarks, flagged_hours, previous_prices),
            batch=batch,
        )

    run_stream(
        _read_price_stream(spark, data_dir, pace),
        update_watermarks,
        warehouse,
        PRICE_WATERMARKS.name,
        pace,
    )
    return table.read()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the RMSE and MAE of logged forecasts per area and horizon as actual prices arrive.

    A late row can replace a price that was already scored, so error sums are stored per month and
    recomputed for the months affected by each batch.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(FORECAST_ERRORS)
    monthly_table = warehouse.table(MONTHLY_ERRORS)
    price_history = Arrivals(warehouse, "forecast_errors_prices", schemas.PRICES)

    def update_errors(batch_df: DataFrame, batch: Batch) -> None:
        months, prices, bounds = price_history.add_and_revisit(
            batch_df, batch, _local_month(), LONGEST_MONTH_HOURS
        )
        forecast_log = read_input(spark, data_dir, schemas.FORECAST_LOG).filter(
            bounds.covers("forecast_timestamp")
        )
        log_with_month = forecast_log.select("*", _local_month("forecast_timestamp"))
        predictions = logged_predictions(
            log_with_month.join(months, months.columns, "left_semi")
        )
        scored = with_price_at(
            predictions,
            deduplicate_by_timestamp(prices),
            "forecast_timestamp",
            "actual",
        )
        error = expr("predicted_price - actual")
        error_sums = scored.groupBy(*months.columns, "h").agg(
            count("*").alias("n"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
        )
        monthly_table.revise(error_sums, scope=months)

        areas = months.select(*AREA).distinct()
        area_errors = (
            monthly_table.read()
            .filter(bounds.covers_area())
            .join(areas, list(AREA), "left_semi")
        )
        metrics = area_errors.groupBy(*AREA, "h").agg(
            expr("sum(n) AS n"),
            expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            expr("sum(absolute) / sum(n) AS mae"),
        )
        table.revise(metrics, scope=areas)

    run_stream(
        _read_price_stream(spark, data_dir, pace),
        update_errors,
        warehouse,
        FORECAST_ERRORS.name,
        pace,
    )
    return table.read()


def _compute_price_state(segments: DataFrame) -> DataFrame:
    """Combine segment summaries into each area's row count, latest timestamp and final EWMAs."""
    mean_idx = EwmaSummary._fields.index("mean")
    ewmas = [
        expr(f"nanvl(max_by(summary[{i}][{mean_idx}], ts), NULL) AS {name}")
        for i, name in enumerate(EWMA_COLUMNS)
    ]
    cumulative = accumulate_segments(segments, AREA, ["ts"], WINDOW_SIZES)
    return cumulative.groupBy(*AREA).agg(
        F.sum("n_rows").alias("n_rows"), F.max("ts").alias("last_ts"), *ewmas
    )


def _flag_accepted_hours(batch_df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the row count, first `row_id` and `accepted` flag for each area and hour in a batch.

    The first row is accepted if its hour is after the watermark and no later hour arrived before it.
    Aggregating first bounds each area's window partition by the number of hours rather than rows.
    """
    hourly = batch_df.groupBy(*AREA, floor_to_hour().alias("hour")).agg(
        F.min("row_id").alias("row_id"), count("*").alias("n")
    )
    running_min_row_id = F.min("row_id").over(
        Window.partitionBy(*AREA).orderBy(desc("hour"))
    )
    return hourly.join(watermarks.select(*AREA, "mark"), list(AREA), "left").withColumn(
        "accepted",
        (col("row_id") == running_min_row_id) & expr("mark IS NULL OR hour > mark"),
    )


def _advance_watermarks(
    watermarks: DataFrame, flagged_hours: DataFrame, previous_prices: DataFrame
) -> DataFrame:
    """Update watermarks and counts from a batch's flagged hours. An hour counts as lost if skipped when first seen."""
    seen_hours = previous_prices.select(
        *AREA, floor_to_hour().alias("hour"), lit(True).alias("seen")
    ).distinct()
    changes = flagged_hours.join(seen_hours, [*AREA, "hour"], "left").selectExpr(
        *AREA,
        "hour AS mark",
        "CAST(accepted AS BIGINT) AS n_accepted",
        "n - CAST(accepted AS BIGINT) AS n_skipped",
        "CAST(NOT accepted AND seen IS NULL AS BIGINT) AS lost_hours",
    )
    counts = [
        F.sum(name).alias(name) for name in ("n_accepted", "n_skipped", "lost_hours")
    ]
    return (
        watermarks.unionByName(changes)
        .groupBy(*AREA)
        .agg(F.max("mark").alias("mark"), *counts)
    )


def _read_price_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_input(spark, data_dir, schemas.PRICES, pace.files_per_batch)


def _local_month(time_column: str = "ts") -> Column:
    return trunc(local_date(time_column), "month").alias("month")
