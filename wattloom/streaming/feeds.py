"""Streaming jobs that ingest feed responses and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, window

from wattloom.market import AREA, DEMAND_STATS, WEATHER_MEASURES
from wattloom.operators.grid import demand_aggregations
from wattloom.operators.joins import broadcast_if_small
from wattloom.operators.ranges import covered_hours, newest_cover, winning_rows
from wattloom.scratch import checkpoint, materialize
from wattloom.session import run_concurrently
from wattloom.sources import schemas
from wattloom.sources.indicator_feed import first_points
from wattloom.sources.inputs import stream_input
from wattloom.sources.loads import ingest_indicator_responses, ingest_weather_responses
from wattloom.sources.schemas import TableSpec, double_columns_ddl
from wattloom.sources.tables import Batch, PartitionBounds, Warehouse
from wattloom.streaming.runner import (
    Arrivals,
    Pace,
    merged_streams,
    rows_of,
    run_stream,
)

AREA_TIME_KEYS = (*AREA, "ts")

INDICATOR_POINTS = TableSpec(
    "indicator_points",
    "indicator_id string, geo_id bigint, ts timestamp, value double, response_id bigint, pos int",
    "ts",
    revised_by=("indicator_id", *AREA_TIME_KEYS),
)
WEATHER_POINTS = TableSpec(
    "weather_points",
    f"response_id bigint, pos int, geo_id bigint, ts timestamp, {double_columns_ddl(WEATHER_MEASURES)}",
    "ts",
    revised_by=AREA_TIME_KEYS,
)
WEATHER_COVERAGE = TableSpec(
    "weather_cover",
    "geo_id bigint, ts timestamp, response_id bigint, whole_hour boolean",
    "ts",
    revised_by=AREA_TIME_KEYS,
)
HOURLY_DEMAND = TableSpec(
    "hourly_demand",
    f"geo_id bigint, ts timestamp, n bigint, {double_columns_ddl(DEMAND_STATS)}",
    "ts",
    revised_by=AREA_TIME_KEYS,
)
MARKET_PAIRS = TableSpec(
    "market_pairs",
    f"price_row_id bigint, weather_row_id bigint, geo_id bigint, ts timestamp, {double_columns_ddl(('price', *WEATHER_MEASURES))}",
    "ts",
)


def stream_indicator_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert price and demand responses, keeping the first-fetched point per indicator, area and timestamp."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(INDICATOR_POINTS)

    def upsert_points(responses: DataFrame, batch: Batch) -> None:
        points = ingest_indicator_responses(warehouse, responses).points()
        existing_points = table.read_within(PartitionBounds.of(points))
        deduped_points = first_points(existing_points.unionByName(points))
        table.revise(
            deduped_points.join(existing_points, ["response_id", "pos"], "left_anti")
        )

    responses = stream_input(
        spark, data_dir, schemas.INDICATOR_RESPONSES, pace.files_per_batch
    )
    run_stream(responses, upsert_points, warehouse, INDICATOR_POINTS.name, pace)
    return table.read().drop("pos")


def stream_weather_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert weather responses, with the latest response taking precedence for each hour it covers.

    A separate coverage table tracks the latest response per hour. This prevents an older, late-arriving
    response from restoring a value that a newer response has cleared.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(WEATHER_POINTS)
    coverage_table = warehouse.table(WEATHER_COVERAGE)

    def upsert_weather(responses: DataFrame, batch: Batch) -> None:
        points = ingest_weather_responses(warehouse, responses)
        batch_coverage = checkpoint(covered_hours(points, WEATHER_MEASURES))
        bounds = PartitionBounds.of(batch_coverage)
        batch_hours = broadcast_if_small(batch_coverage)
        existing_coverage, existing_points = (
            target.read_within(bounds).join(
                batch_hours, list(AREA_TIME_KEYS), "left_semi"
            )
            for target in (coverage_table, table)
        )
        coverage = checkpoint(
            newest_cover(existing_coverage.unionByName(batch_coverage))
        )
        candidates = existing_points.unionByName(points).dropDuplicates(
            ["response_id", "pos"]
        )
        updates = winning_rows(
            candidates, broadcast_if_small(coverage), WEATHER_MEASURES
        )
        run_concurrently(
            spark,
            lambda: coverage_table.revise(coverage),
            lambda: table.revise(updates, scope=coverage),
        )

    responses = stream_input(
        spark, data_dir, schemas.WEATHER_RESPONSES, pace.files_per_batch
    )
    run_stream(responses, upsert_weather, warehouse, WEATHER_POINTS.name, pace)
    return table.read()


def stream_demand_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    lateness: str | None = None,
) -> DataFrame:
    """Update hourly demand statistics as readings arrive.

    The state holds a few aggregates per area and hour. By default it is never evicted, so all late readings
    are included. A `lateness` such as "60 days" sets a watermark that bounds the state and drops later arrivals.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(HOURLY_DEMAND)
    readings = stream_input(
        spark, data_dir, schemas.DEMAND, pace.files_per_batch
    ).filter("ts IS NOT NULL")
    if lateness:
        readings = readings.withWatermark("ts", lateness)
    aggs = {"n": count("demand_value")} | demand_aggregations()
    hourly = readings.groupBy(*AREA, window("ts", "1 hour")).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )

    def upsert_demand(updates: DataFrame, batch: Batch) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so materialize into the main session.
        table.revise(
            materialize(updates.selectExpr(*AREA, "window.start AS ts", *aggs), spark)
        )

    run_stream(
        hourly, upsert_demand, warehouse, HOURLY_DEMAND.name, pace, output_mode="update"
    )
    return table.read()


def stream_market_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Join prices and weather on area and timestamp, appending each match as soon as both sides have arrived."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(MARKET_PAIRS)
    price_history = Arrivals(warehouse, "market_pairs_prices", schemas.PRICES)
    weather_history = Arrivals(warehouse, "market_pairs_weather", schemas.WEATHER)

    def join_weather(prices: DataFrame, weather: DataFrame) -> DataFrame:
        left = prices.selectExpr(*AREA, "ts", "row_id AS price_row_id", "price")
        return left.join(
            weather.selectExpr(
                *AREA, "ts", "row_id AS weather_row_id", *WEATHER_MEASURES
            ),
            [*AREA, "ts"],
        )

    def append_pairs(batch_df: DataFrame, batch: Batch) -> None:
        prices = rows_of(batch_df, schemas.PRICES)
        weather = rows_of(batch_df, schemas.WEATHER)
        bounds = PartitionBounds.of(batch_df)
        all_weather = (
            weather_history.before(batch, bounds)
            .drop("batch_number")
            .unionByName(weather)
        )
        pairs = join_weather(prices, all_weather).union(
            join_weather(price_history.before(batch, bounds), weather)
        )
        run_concurrently(
            spark,
            lambda: table.append(pairs, batch),
            lambda: price_history.add(prices, batch),
            lambda: weather_history.add(weather, batch),
        )

    combined_stream = merged_streams(
        spark, data_dir, pace, schemas.PRICES, schemas.WEATHER
    )
    run_stream(combined_stream, append_pairs, warehouse, MARKET_PAIRS.name, pace)
    return table.read()
