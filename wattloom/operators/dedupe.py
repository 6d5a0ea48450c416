"""Deduplication of time series rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wattloom.functions.clock import floor_to_hour
from wattloom.market import AREA


def deduplicate_by_timestamp(
    df: DataFrame, keys: Sequence[str] = AREA, *, count_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest `row_id` for each series and timestamp, even if its measures are null.

    Rows with a null timestamp are dropped. Partial aggregation removes duplicates before the shuffle,
    so even a heavily duplicated timestamp sends at most one row per input split to any task.
    """
    group_keys = [*keys, "ts"]
    first_value_aggs = [
        expr(f"min_by(`{name}`, row_id) AS `{name}`")
        for name in df.columns
        if name not in group_keys
    ]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    return (
        df.filter("ts IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*first_value_aggs, *count_aggs)
    )


def deduplicate_by_hour(df: DataFrame, keys: Sequence[str] = AREA) -> DataFrame:
    """Keep the row with the lowest `row_id` for each series and hour, with `ts` truncated to the hour."""
    return deduplicate_by_timestamp(df.withColumn("ts", floor_to_hour()), keys)
