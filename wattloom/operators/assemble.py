"""Join weather, prices and demand into the market DataFrame, which has one row per area and hour."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from wattloom.functions.clock import is_in_hour_range
from wattloom.market import AREA, WEATHER_MEASURES, get_history_start, get_outlook_end
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.grid import demand_aggregations, aggregate_hourly
from wattloom.operators.joins import prepare_for_skew_join


def join_prices(
    weather_df: DataFrame,
    prices_df: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Join weather to prices on `keys` and `ts`. Duplicate join keys on either side fan out."""
    join_keys = [*keys, "ts"]
    return weather_df.select(*join_keys, *WEATHER_MEASURES).join(
        prices_df.select(*join_keys, "price"), join_keys, how
    )


def join_hourly_demand(
    hourly_df: DataFrame, demand_df: DataFrame, keys: Sequence[str] = AREA
) -> DataFrame:
    """Add demand statistics for the hour starting at `ts`. Readings are aggregated before the join."""
    return hourly_df.join(
        aggregate_hourly(demand_df, demand_aggregations(), keys), [*keys, "ts"], "left"
    )


def build_market_pairs(
    weather_df: DataFrame,
    prices_df: DataFrame,
    demand_df: DataFrame,
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Join weather, prices and hourly demand on `keys` and `ts` without deduplicating."""
    hourly_demand_df = prepare_for_skew_join(
        aggregate_hourly(demand_df, demand_aggregations(), keys)
    )
    return join_prices(weather_df, prices_df, keys=keys).join(
        hourly_demand_df, [*keys, "ts"], "left"
    )


def build_distinct_market_pairs(
    weather_df: DataFrame,
    prices_df: DataFrame,
    demand_df: DataFrame,
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Return distinct `build_market_pairs` rows with a `copies` count, counting before the join to avoid fan-out."""

    def count_duplicates(
        df: DataFrame, measures: Sequence[str], count_column: str
    ) -> DataFrame:
        return df.groupBy(*keys, "ts", *measures).agg(count("*").alias(count_column))

    join_keys = [*keys, "ts"]
    pairs_df = count_duplicates(weather_df, WEATHER_MEASURES, "_weather").join(
        count_duplicates(prices_df, ["price"], "_prices"), join_keys
    )
    joined_df = pairs_df.join(
        prepare_for_skew_join(aggregate_hourly(demand_df, demand_aggregations(), keys)),
        join_keys,
        "left",
    )
    return joined_df.withColumn("copies", expr("_weather * _prices")).drop(
        "_weather", "_prices"
    )


def build_market_hours(
    weather_df: DataFrame,
    prices_df: DataFrame,
    demand_df: DataFrame,
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Deduplicate weather and prices, keeping the first stored rows, then inner join them and add hourly demand."""
    joined_df = join_prices(
        deduplicate_by_timestamp(weather_df, keys),
        deduplicate_by_timestamp(prices_df, keys),
        keys=keys,
    )
    return join_hourly_demand(joined_df, demand_df, keys)


def build_scoring_hours(
    weather_df: DataFrame,
    prices_df: DataFrame,
    demand_df: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Build scoring rows for each weather hour from the start of the lookback window to the end of the outlook.

    Price and demand are null where missing and after `as_of`, when they are not yet available.
    """
    return build_weather_hours(
        weather_df,
        prices_df,
        demand_df,
        get_history_start(as_of),
        as_of,
        get_outlook_end(as_of),
        keys,
    )


def build_weather_hours(
    weather_df: DataFrame,
    prices_df: DataFrame,
    demand_df: DataFrame,
    start_ts: datetime,
    cutoff_ts: datetime,
    end_ts: datetime,
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Return hourly weather from `start_ts` through `end_ts`, with price and demand for hours through `cutoff_ts`."""
    ts = col("ts")
    spine_df = deduplicate_by_timestamp(
        weather_df.filter(ts.between(start_ts, end_ts)), keys
    )
    joined_df = join_prices(
        spine_df,
        deduplicate_by_timestamp(
            prices_df.filter(ts.between(start_ts, cutoff_ts)), keys
        ),
        "left",
        keys,
    )
    return join_hourly_demand(
        joined_df, demand_df.filter(is_in_hour_range(start_ts, cutoff_ts)), keys
    )
