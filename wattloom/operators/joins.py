"""Join helpers for data that is skewed by series or timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from wattloom.market import AREA

MAX_BROADCAST_ROWS = 200_000
NUM_SALT_BUCKETS = 64


def broadcast_if_small(
    checkpointed_df: DataFrame, fallback_hint: str = "merge"
) -> DataFrame:
    """Hint a broadcast join for a narrow, checkpointed DataFrame if its row count is small, else use `fallback_hint`.

    A checkpoint inherits its plan's size estimate, which can be far too low after an `explode`.
    """
    return (
        broadcast(checkpointed_df)
        if _is_small(checkpointed_df)
        else checkpointed_df.hint(fallback_hint)
    )


def join_series_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str] = AREA, how: str = "inner"
) -> DataFrame:
    """Join per-series statistics to each row. `stats_df` should be a narrow table, already written or checkpointed.

    If `stats_df` is too large to broadcast, salting spreads each hot series across many partitions, which
    adaptive query execution splits further if needed. The salt includes the source partition ID, so even
    duplicates of a single timestamp are distributed.
    """
    can_broadcast = _is_small(stats_df)
    if can_broadcast and keys:
        return df.join(broadcast(stats_df), list(keys), how)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash("ts", spark_partition_id()), NUM_SALT_BUCKETS)
    )
    salted_stats_df = stats_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted_df.join(
        salted_stats_df.hint("broadcast" if can_broadcast else "merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a DataFrame aggregated by series and `ts` for a join with rows that may be heavily skewed on `ts`.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Recomputing
    `ts` stops Spark from reusing the aggregate's partitioning, which would disable that optimization.
    """
    return aggregated_df.withColumn("ts", timestamp_micros(unix_micros("ts")))


def _is_small(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS
