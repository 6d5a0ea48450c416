"""Jobs that reorganise stored series: by period, in time order, without repeats, or from their text form."""

from datetime import datetime
from functools import partial, reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, last_day, lit

from wattloom.errors import BadTimestampError, EmptyInputError
from wattloom.functions.clock import (
    floor_to_hour,
    floor_datetime_to_hour,
    local_date,
    to_local_midnight,
    format_local_timestamp,
    to_local_timestamp,
)
from wattloom.functions.parsing import parse_stored_time
from wattloom.market import AREA, HISTORY_DAYS, WEATHER_MEASURES, ZONE
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.quality import has_any
from wattloom.operators.series import Series
from wattloom.session import run_concurrently
from wattloom.sources import schemas
from wattloom.sources.inputs import nan_to_null, read_input, read_raw, get_or_seed_table
from wattloom.sources.loads import with_row_ids
from wattloom.sources.schemas import TableSpec
from wattloom.sources.tables import Warehouse

DEFAULT_SCAN_START = datetime(2024, 3, 25, 10, 30, tzinfo=ZoneInfo(ZONE))
DEFAULT_SCAN_END = datetime(2024, 12, 20, 18, 45, tzinfo=ZoneInfo(ZONE))
MAX_TABLES_IN_MESSAGE = 10


def scan_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime = DEFAULT_SCAN_START,
    end: datetime = DEFAULT_SCAN_END,
) -> DataFrame:
    """Store demand by month and read one range back. Both bounds are floored to the hour and included."""
    timed = read_input(spark, data_dir, schemas.DEMAND).filter("ts IS NOT NULL")
    return (
        Warehouse(spark, out_dir)
        .adopt(schemas.DEMAND, timed)
        .read_between(floor_datetime_to_hour(start), floor_datetime_to_hour(end))
    )


def sort_by_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write demand ordered by area and time, with each reading's position in its series, from 1."""
    timed = read_input(spark, data_dir, schemas.DEMAND).filter("ts IS NOT NULL")
    numbered = Series.of(timed, order=["ts", "row_id"]).numbered().frame
    ordered = numbered.selectExpr(
        "row_id", *AREA, "pos + 1 AS pos", "ts", "demand_value"
    ).orderBy(*AREA, "pos")
    return Warehouse(spark, out_dir).publish("ordered_demand", ordered)


def dedupe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand reading stored first for each area and instant, and how many rows there were."""
    return deduplicate_by_timestamp(
        read_input(spark, data_dir, schemas.DEMAND), count_as="n_rows"
    )


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather rows that have at least one measure."""
    return read_input(spark, data_dir, schemas.WEATHER).filter(
        has_any(WEATHER_MEASURES)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instant of every text-stamped row, null where the text is unreadable."""
    rows = read_input(spark, data_dir, schemas.TEXT_SERIES)
    return rows.select(
        "row_id", "source_table", "geo_id", parse_stored_time("ts_text").alias("ts")
    )


def validate_timestamps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Say which text-stamped series have only readable times, and quarantine the rows that do not.

    An empty input is an error, and so is any unreadable time in `strict` mode.
    """
    rows = read_raw(spark, data_dir, schemas.TEXT_SERIES)
    bad = _quarantine_unreadable(Warehouse(spark, out_dir), rows, strict)
    series = ["source_table", *AREA]
    sizes = rows.groupBy(*series).agg(count("*").alias("n_rows"))
    faults = bad.groupBy(*series).agg(
        count("*").alias("n_bad"), F.min("row_id").alias("first_bad_row_id")
    )
    return (
        sizes.join(faults, series, "left")
        .fillna({"n_bad": 0})
        .withColumn("passed", col("n_bad") == 0)
    )


def import_text_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Move text-stamped history into the typed price and demand tables, and return what these then hold.

    Every stored row stays, instants that a table already has are left alone, and rows
    with unreadable times are quarantined.
    """
    warehouse = Warehouse(spark, out_dir)
    rows = read_raw(spark, data_dir, schemas.TEXT_SERIES)
    _quarantine_unreadable(warehouse, rows, strict)
    parsed = nan_to_null(rows).withColumn("ts", parse_stored_time("ts_text"))

    def move(spec: TableSpec, measure: str) -> DataFrame:
        own = parsed.filter(col("source_table") == spec.name).select(
            "row_id", *AREA, "ts", "reading"
        )
        readings = deduplicate_by_timestamp(own).withColumnRenamed("reading", measure)
        table = get_or_seed_table(warehouse, data_dir, spec)
        new = readings.join(
            table.read(table.periods_of(readings)), [*AREA, "ts"], "left_anti"
        )
        table.append(with_row_ids(new, after=table.last_row_id()))
        held = nan_to_null(table.read())
        return held.select(
            lit(spec.name).alias("source_table"),
            *AREA,
            "ts",
            col(measure).alias("reading"),
        )

    moves = [
        partial(move, schemas.PRICES, "price"),
        partial(move, schemas.DEMAND, "demand_value"),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *moves))


def local_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price row's time on the local clock, floored, as stored text, and with the dates a run derives."""
    day = local_date()
    return read_input(spark, data_dir, schemas.PRICES).select(
        "row_id",
        to_local_timestamp().alias("local_ts"),
        floor_to_hour().alias("hour_ts"),
        to_local_midnight(day).alias("day_start"),
        format_local_timestamp().alias("stored_text"),
        date_sub(day, HISTORY_DAYS).alias("history_start"),
        date_add(day, 1).alias("forecast_end"),
        last_day(day).alias("month_end"),
    )


def _quarantine_unreadable(
    warehouse: Warehouse, rows: DataFrame, strict: bool
) -> DataFrame:
    """Write the rows whose time cannot be read, untouched, to `unreadable_times` and return them."""
    if rows.isEmpty():
        raise EmptyInputError(f"{schemas.TEXT_SERIES.name} has no rows.")
    bad = warehouse.publish(
        "unreadable_times", rows.filter(parse_stored_time("ts_text").isNull())
    )
    if strict and (
        faults := bad.groupBy("source_table")
        .count()
        .orderBy("source_table")
        .take(MAX_TABLES_IN_MESSAGE)
    ):
        raise BadTimestampError(
            "Unreadable timestamps: "
            + ", ".join(f"{n} in {table}" for table, n in faults)
        )
    return bad
