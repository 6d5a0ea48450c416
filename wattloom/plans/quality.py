"""Data quality jobs that report missing and duplicate data in the stored time series."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wattloom.market import AREA, MARKET_MEASURES, WEATHER_MEASURES
from wattloom.operators.grid import find_missing_hours, find_gaps
from wattloom.operators.quality import coverage_by_day, edges, null_counts, take_stock
from wattloom.plans.frames import materialize_market_counts
from wattloom.sources import schemas
from wattloom.sources.inputs import read_input
from wattloom.sources.tables import Warehouse

MEASURES_BY_TABLE = {
    schemas.PRICES: ["price"],
    schemas.WEATHER: WEATHER_MEASURES,
    schemas.DEMAND: ["demand_value"],
}


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamp, row counts and duplicate count for each stored series."""
    return _profile_tables(spark, data_dir, take_stock).drop("null_cells", "clean_rows")


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per source table, area and measure."""
    counts_df = _profile_tables(spark, data_dir, null_counts)
    return counts_df.selectExpr(
        "source_table",
        *AREA,
        "measure",
        "n_rows",
        "n_null",
        "null_cells AS area_null_cells",
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with no price row between each area's first and last price."""
    return find_missing_hours(read_input(spark, data_dir, schemas.PRICES))


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each demand series as ranges to backfill, since incremental loads only fetch newer data."""
    return find_gaps(read_input(spark, data_dir, schemas.DEMAND), "demand_value")


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours covered by each feed, and by all three, per area and local date."""
    tables = {
        "price_hours": schemas.PRICES,
        "weather_hours": schemas.WEATHER,
        "demand_hours": schemas.DEMAND,
    }
    return coverage_by_day(
        {
            name: (read_input(spark, data_dir, spec), MEASURES_BY_TABLE[spec])
            for name, spec in tables.items()
        }
    )


def edge_rows(
    spark: SparkSession, data_dir: str, head: int = 1, tail: int = 1000
) -> DataFrame:
    """Return the first `head` and last `tail` readings of each demand series for spot checks."""
    edges_df = edges(read_input(spark, data_dir, schemas.DEMAND), head, tail)
    return edges_df.select(*AREA, "edge", "pos", "row_id", "ts", "demand_value")


def market_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the market frame's time range, missing hours, duplicate rows and null values per area."""
    return assess_market_quality(
        Warehouse(spark, out_dir), materialize_market_counts(spark, data_dir)
    )


def assess_market_quality(warehouse: Warehouse, market_df: DataFrame) -> DataFrame:
    """Compute per-area data quality metrics for a market frame, and write the missing hours to `missing_hours`."""
    missing_hours_df = warehouse.publish("missing_hours", find_missing_hours(market_df))
    missing_counts_df = missing_hours_df.groupBy(*AREA).agg(
        count("*").alias("n_absent")
    )
    return (
        take_stock(market_df, MARKET_MEASURES)
        .join(missing_counts_df, list(AREA), "left")
        .selectExpr(
            *AREA,
            "first_ts",
            "last_ts",
            "n_rows",
            "coalesce(n_absent, 0) AS missing_hours",
            "n_duplicates AS duplicate_rows",
            "null_cells",
            "clean_rows",
        )
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile_func: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    profile_dfs = [
        profile_func(read_input(spark, data_dir, spec), measures).select(
            lit(spec.name).alias("source_table"), "*"
        )
        for spec, measures in MEASURES_BY_TABLE.items()
    ]
    return reduce(DataFrame.union, profile_dfs)
