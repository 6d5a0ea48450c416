"""Hourly grid generation, resampling and gap detection."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    expr,
    lag,
    lit,
    shiftright,
    stddev_samp,
)

from wattloom.functions.clock import (
    HOUR_MICROS,
    add_hours,
    to_epoch_hour,
    floor_to_hour,
    from_epoch_hour,
)
from wattloom.market import AREA, DEMAND_STATS
from wattloom.scratch import checkpoint
from wattloom.session import get_shuffle_partitions

GRID_CHUNK_HOURS = 1024
PARTITIONS_PER_GRID_TASK = 16


def get_time_bounds(df: DataFrame, keys: Sequence[str] = AREA) -> DataFrame:
    """Return the `first_ts` and `last_ts` of each series."""
    return df.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def build_hourly_grid(bounds_df: DataFrame, keys: Sequence[str] = AREA) -> DataFrame:
    """Generate timestamps one elapsed hour apart from `first_ts` through `last_ts` for each row of `bounds_df`."""
    ranges_df = bounds_df.filter("first_ts <= last_ts").withColumn(
        "_last",
        expr(f"(unix_micros(last_ts) - unix_micros(first_ts)) DIV {HOUR_MICROS}"),
    )
    chunks_df = ranges_df.withColumn(
        "_from", expr(f"explode(sequence(0L, _last, {GRID_CHUNK_HOURS}L))")
    )
    # Chunks are tiny until exploded. An explicit partition count stops Spark from coalescing them into one task.
    spark = bounds_df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // PARTITIONS_PER_GRID_TASK,
    )
    partitioned_df = chunks_df.repartition(n_partitions, *keys, "_from")
    hour_offsets = expr(
        f"explode(sequence(_from, least(_from + {GRID_CHUNK_HOURS - 1}, _last)))"
    )
    return partitioned_df.withColumn("_hour", hour_offsets).select(
        *keys, add_hours("first_ts", col("_hour")).alias("ts")
    )


def aggregate_hourly(
    df: DataFrame, aggregations: Mapping[str, Column], keys: Sequence[str] = AREA
) -> DataFrame:
    """Aggregate each series by UTC hour, omitting empty hours. `ts` is the start of the hour."""
    hourly_groups = df.filter("ts IS NOT NULL").groupBy(
        *keys, floor_to_hour().alias("ts")
    )
    return hourly_groups.agg(*(agg.alias(name) for name, agg in aggregations.items()))


def resample(
    df: DataFrame, aggregations: Mapping[str, Column], keys: Sequence[str] = AREA
) -> DataFrame:
    """Apply `aggregate_hourly` and fill empty hours between each series' first and last hour with nulls."""
    hourly_df = checkpoint(aggregate_hourly(df, aggregations, keys))
    return build_hourly_grid(get_time_bounds(hourly_df, keys), keys).join(
        hourly_df.hint("merge"), [*keys, "ts"], "left"
    )


def demand_aggregations() -> dict[str, Column]:
    """Return the min, max, mean and sample standard deviation expressions for demand, keyed by hourly column name."""
    return {
        name: agg_func("demand_value")
        for name, agg_func in zip(DEMAND_STATS, (F.min, F.max, avg, stddev_samp))
    }


def find_missing_hours(
    df: DataFrame,
    keys: Sequence[str] = AREA,
    first: datetime | None = None,
    last: datetime | None = None,
) -> DataFrame:
    """Return the hourly grid timestamps missing from each series. The bounds default to the series' time range.

    Timestamps are matched exactly, so a row at 10:15 does not count for 10:00.
    """
    bound_overrides = {
        name: lit(ts) for name, ts in (("first_ts", first), ("last_ts", last)) if ts
    }
    grid_df = build_hourly_grid(
        get_time_bounds(df, keys).withColumns(bound_overrides), keys
    )
    return grid_df.join(df.select(*keys, "ts").distinct(), [*keys, "ts"], "left_anti")


def find_gaps(df: DataFrame, measure: str, keys: Sequence[str] = AREA) -> DataFrame:
    """Return each range of consecutive hours with no value for `measure`, excluding leading and trailing gaps."""
    observed_df = df.dropna(subset=["ts", measure]).select(
        *keys, to_epoch_hour().alias("hour")
    )
    # Encode each chunk's observed hours as a 64-bit bitmap to reduce dense readings before the shuffle.
    bitmaps_df = observed_df.groupBy(*keys, shiftright("hour", 6).alias("chunk")).agg(
        expr("bit_or(shiftleft(1L, CAST(hour & 63 AS INT))) AS bits")
    )
    decoded_df = bitmaps_df.withColumn(
        "hours",
        expr(
            "filter(sequence(chunk * 64, chunk * 64 + 63), (hour, i) -> getbit(bits, i) = 1)"
        ),
    )
    prev_chunk_last_hour = lag(array_max("hours")).over(
        Window.partitionBy(*keys).orderBy("chunk")
    )
    hour_pairs_df = decoded_df.withColumn("carried", prev_chunk_last_hour).select(
        *keys,
        expr(
            "inline(transform(hours, (hour, i) -> struct(coalesce(get(hours, i - 1), carried), hour)))"
        ),
    )
    gaps_df = hour_pairs_df.toDF(*keys, "previous", "hour").filter(
        "hour - previous > 1"
    )
    return gaps_df.select(
        *keys,
        from_epoch_hour(col("previous") + 1).alias("gap_start"),
        from_epoch_hour(col("hour") - 1).alias("gap_end"),
        expr("hour - previous - 1 AS n_hours"),
    )
