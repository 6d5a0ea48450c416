"""Strategies for loading feed data into warehouse tables: full load, incremental append and range overwrite."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, monotonically_increasing_id

from wattloom.errors import BadTimestampError
from wattloom.functions.clock import floor_datetime_to_hour, is_in_hour_range
from wattloom.market import AREA, DEMAND_INDICATOR, PRICE_INDICATOR, WEATHER_MEASURES
from wattloom.operators.grid import aggregate_hourly, resample
from wattloom.operators.joins import broadcast_if_small
from wattloom.operators.quality import has_any
from wattloom.operators.ranges import (
    covered_hours,
    past_the_mark,
    uncovered_rows,
    winning_rows,
)
from wattloom.scratch import checkpoint
from wattloom.session import run_concurrently
from wattloom.sources import schemas
from wattloom.sources.indicator_feed import (
    DecodedResponses,
    decode_responses,
    first_points,
)
from wattloom.sources.schemas import TableSpec
from wattloom.sources.tables import Table, Warehouse
from wattloom.sources.weather_feed import flatten_responses, invalid_responses

log = logging.getLogger(__name__)

MEASURE_BY_INDICATOR = {PRICE_INDICATOR: "price", DEMAND_INDICATOR: "demand_value"}
TABLE_BY_INDICATOR = {PRICE_INDICATOR: schemas.PRICES, DEMAND_INDICATOR: schemas.DEMAND}


def ingest_indicator_responses(
    warehouse: Warehouse, responses: DataFrame, indicators: Sequence[str] | None = None
) -> DecodedResponses:
    """Decode responses for `indicators` (all by default), and quarantine rejected responses with their outcome."""
    if indicators is not None:
        responses = responses.filter(col("indicator_id").isin(*indicators))
    decoded = decode_responses(responses)
    warehouse.table(schemas.REJECTED_INDICATOR_RESPONSES).append_new(
        decoded.rejects(), ["response_id"]
    )
    return decoded


def ingest_weather_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Flatten weather responses into rows, and quarantine invalid responses with a rejection reason."""
    rejected_table = warehouse.table(schemas.REJECTED_WEATHER_RESPONSES)
    points, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(flatten_responses(responses)),
        lambda: rejected_table.append_new(
            invalid_responses(responses), ["response_id"]
        ),
    )
    return points


def quarantine_null_timestamps(
    warehouse: Warehouse, df: DataFrame, table_name: str, *, strict: bool = False
) -> int:
    """Write null-timestamp rows to `<table_name>_without_time` and return their count. If `strict`, raise on any."""
    null_ts_count = warehouse.publish(
        f"{table_name}_without_time", df.filter("ts IS NULL")
    ).count()
    if null_ts_count and strict:
        raise BadTimestampError(
            f"{table_name} has {null_ts_count} rows without a time."
        )
    log.info("Set aside %d rows of %s without a time.", null_ts_count, table_name)
    return null_ts_count


def get_indicator_readings(points: DataFrame, indicator: str) -> DataFrame:
    """Return the indicator's first point per area and timestamp, with `value` renamed to its measure name."""
    deduped_points = first_points(points.filter(col("indicator_id") == indicator))
    return deduped_points.select(
        *AREA, "ts", col("value").alias(MEASURE_BY_INDICATOR[indicator])
    )


def replace_prices(warehouse: Warehouse, points: DataFrame) -> Table:
    """Overwrite the price table with mean prices on a dense hourly grid. An empty load leaves it unchanged."""
    hourly_prices = resample(
        get_indicator_readings(points, PRICE_INDICATOR), {"price": avg("price")}
    )
    table = warehouse.table(schemas.PRICES)
    table.replace(with_row_ids(hourly_prices))
    return table


def replace_demand(warehouse: Warehouse, points: DataFrame) -> Table:
    """Overwrite the demand table with demand points at their source grain. An empty load leaves it unchanged."""
    table = warehouse.table(schemas.DEMAND)
    table.replace(with_row_ids(get_indicator_readings(points, DEMAND_INDICATOR)))
    return table


def append_incremental(
    table: Table,
    readings: DataFrame,
    start: datetime,
    end: datetime,
    *,
    hourly: bool = True,
) -> DataFrame:
    """Append readings after each area's high-water mark (latest stored hour), within the hours `start` to `end`.

    Readings are averaged per hour if `hourly` is set, and stored as is otherwise. Gaps before the high-water mark
    are not backfilled. Returns all rows now stored in the range, with `is_new` flagging the appended ones.
    """
    in_range = is_in_hour_range(start, end)

    def read_stored_range() -> DataFrame:
        return table.read_between(
            floor_datetime_to_hour(start),
            floor_datetime_to_hour(end) + timedelta(hours=1),
        ).filter(in_range)

    new_readings = past_the_mark(readings.filter(in_range), read_stored_range())
    last_id = table.last_row_id()
    if hourly:
        new_readings = aggregate_hourly(
            new_readings,
            {name: avg(name) for name in readings.columns if name not in (*AREA, "ts")},
        )
    table.append(with_row_ids(new_readings, after=last_id))
    return read_stored_range().withColumn("is_new", col("row_id") > last_id)


def overwrite_weather_ranges(
    table: Table, points: DataFrame, target_hours: DataFrame | None = None
) -> int:
    """Overwrite the time range covered by each response in one atomic write. Newer responses take precedence.

    If `target_hours` (area and `ts`) is given, all other hours are unchanged. New rows get unused IDs, and rows that
    are already stored keep theirs. Returns the number of response rows dropped because all their measures were null.
    """
    response_hours = covered_hours(points, WEATHER_MEASURES)
    coverage, empty_row_count = run_concurrently(
        table.spark,
        lambda: checkpoint(
            response_hours
            if target_hours is None
            else response_hours.join(target_hours, [*AREA, "ts"], "left_semi")
        ),
        points.filter(~has_any(WEATHER_MEASURES)).count,
    )
    periods = table.periods_of(coverage)
    coverage = broadcast_if_small(coverage)
    join_keys = [*AREA, "ts", "response_id"]
    existing_df = table.read(periods)
    already_loaded_df = existing_df.filter("response_id IS NOT NULL").join(
        coverage, join_keys, "left_semi"
    )
    new_df = winning_rows(points, coverage, WEATHER_MEASURES).join(
        already_loaded_df, join_keys, "left_anti"
    )
    inserts_df = with_row_ids(
        new_df.repartition(*AREA, "ts"), table.last_row_id(), then_by=["pos"]
    ).drop("pos")
    table.replace_periods(
        periods,
        uncovered_rows(existing_df, coverage)
        .unionByName(already_loaded_df)
        .unionByName(inserts_df),
    )
    log.info("Dropped %d weather rows without any measure.", empty_row_count)
    return empty_row_count


def with_row_ids(
    df: DataFrame, after: int = 0, then_by: Sequence[str] = ()
) -> DataFrame:
    """Assign unique row IDs greater than `after`. Sorting first keeps the IDs deterministic across task retries."""
    sorted_df = df.sortWithinPartitions(*AREA, "ts", *then_by)
    return sorted_df.withColumn("row_id", monotonically_increasing_id() + (after + 1))


class ProcessedResponseLog:
    """Tracks the IDs of responses that a load has processed, so later runs can skip them."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(TableSpec(name, "response_id bigint"))

    def outstanding(self, responses: DataFrame) -> DataFrame | None:
        """Return the unprocessed responses, or None. The lookup reads only IDs, then prunes the scan by ID range."""
        if not self.table.exists():
            return responses
        unprocessed_ids = checkpoint(
            responses.select("response_id").subtract(self.table.read())
        )
        min_id, max_id = unprocessed_ids.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        if min_id is None:
            return None
        responses_in_range = responses.filter(
            col("response_id").between(min_id, max_id)
        )
        return responses_in_range.join(
            broadcast_if_small(unprocessed_ids), "response_id", "left_semi"
        )

    def record(self, responses: DataFrame) -> None:
        self.table.append(responses.select("response_id").distinct())
