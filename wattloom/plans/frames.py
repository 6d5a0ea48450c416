"""Jobs that resample the stored time series to an hourly grain and join them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from wattloom.functions.calendar import CALENDAR_FIELDS, MARKET_REGIMES
from wattloom.functions.terms import NET_LOAD_FIELDS
from wattloom.market import AREA, COUNTRY, DEFAULT_AS_OF, MARKET_MEASURES
from wattloom.operators.assemble import (
    build_distinct_market_pairs,
    build_market_pairs,
    build_scoring_hours,
)
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.enrich import with_calendar, with_net_load
from wattloom.operators.grid import demand_aggregations, aggregate_hourly, resample
from wattloom.scratch import materialize
from wattloom.sources import schemas
from wattloom.sources.inputs import read_holidays, read_input, read_market_inputs
from wattloom.sources.loads import quarantine_null_timestamps
from wattloom.sources.tables import Warehouse

REPORT_COLUMNS = (
    *AREA,
    "ts",
    *MARKET_MEASURES,
    *CALENDAR_FIELDS,
    *MARKET_REGIMES,
    "is_national_holiday",
    "holiday_name",
    *NET_LOAD_FIELDS,
    "tariff_period",
)


def bucket_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand for each area and hour that has readings."""
    return aggregate_hourly(
        read_input(spark, data_dir, schemas.DEMAND),
        {"demand_value": avg("demand_value")},
    )


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices and resample them to a dense hourly series, with nulls for missing hours."""
    return resample(
        deduplicate_by_timestamp(read_input(spark, data_dir, schemas.PRICES)),
        {"price": avg("price")},
    )


def resample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample demand to a dense hourly series of count, min, max, mean and standard deviation."""
    demand_df = read_input(spark, data_dir, schemas.DEMAND)
    return resample(
        demand_df, {"n": count("demand_value")} | demand_aggregations()
    ).fillna({"n": 0})


def training_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the market frame over all history. Quarantine demand rows with null timestamps, or raise if `strict`."""
    weather_df, prices_df, demand_df = read_market_inputs(spark, data_dir)
    quarantine_null_timestamps(
        Warehouse(spark, out_dir), demand_df, schemas.DEMAND.name, strict=strict
    )
    return build_market_pairs(weather_df, prices_df, demand_df)


def scoring_frame(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the market frame around `as_of`, left-joining onto weather to keep future hours."""
    return build_scoring_hours(*read_market_inputs(spark, data_dir), as_of)


def report_frame(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Return distinct market rows without nulls, enriched with calendar, holiday, net load and tariff columns."""
    report_df = prepare_report_rows(materialize_market_counts(spark, data_dir))
    return with_calendar(report_df, read_holidays(spark, data_dir), country).select(
        *REPORT_COLUMNS
    )


def materialize_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize distinct market rows and their counts (`copies`) so downstream steps do not repeat the join."""
    return materialize(
        build_distinct_market_pairs(*read_market_inputs(spark, data_dir))
    )


def prepare_report_rows(market_counts_df: DataFrame) -> DataFrame:
    """Drop rows with any null and add net load, scaled by the solar and wind maxima of the remaining rows."""
    return with_net_load(market_counts_df.drop("copies").dropna())
