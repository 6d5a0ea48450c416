"""Split long series into fixed-size blocks of rows that tasks can process independently."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from wattloom.operators.arrow import sort_group
from wattloom.operators.exponential import (
    EwmaSummary,
    accumulate_segments,
    summarize_segments,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.operators.windows import BlockStartState, FeatureColumns
from wattloom.scratch import checkpoint
from wattloom.session import get_shuffle_partitions

WIDE_FEATURE_THRESHOLD = 32


def with_series_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each series' zero-based row index `_pos` and row count `_length` without moving it to one partition.

    Range partitioning balances the sorted rows regardless of key or time skew. Each partition is
    numbered independently, and only the per-partition row counts are summed for each series.
    """
    sort_columns = [*keys, *order_by]
    partitioned_df = checkpoint(
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    counts_df = partitioned_df.groupBy(*keys, "_run").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_run")
    series_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = counts_df.select(
        *keys,
        "_run",
        (F.sum("_rows").over(cumulative_window) - col("_rows") - col("_first")).alias(
            "_shift"
        ),
        F.sum("_rows").over(series_window).alias("_length"),
    )
    numbered_df = partitioned_df.join(
        broadcast_if_small(checkpoint(offsets_df)), [*keys, "_run"]
    )
    return numbered_df.select(*df.columns, expr("_serial + _shift AS _pos"), "_length")


def split_into_overlapping_blocks(
    numbered_df: DataFrame, block_rows: int, before: int, after: int
) -> DataFrame:
    """Assign each row a `_block` and replicate it to other blocks whose windows include it. `_own` flags the original."""
    first_block = f"greatest(_pos - {after}, 0) DIV {block_rows}"
    last_block = f"least(_pos + {before}, _length - 1) DIV {block_rows}"
    exploded_df = numbered_df.withColumn(
        "_block", expr(f"explode(sequence({first_block}, {last_block}))")
    )
    return exploded_df.withColumn("_own", expr(f"_pos DIV {block_rows} = _block"))


def drop_overlap_rows(blocks_df: DataFrame) -> DataFrame:
    """Drop the extra rows added by `split_into_overlapping_blocks`, along with the helper columns."""
    return blocks_df.filter("_own").drop("_pos", "_length", "_block", "_own")


def compute_features_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    feature_columns: FeatureColumns,
) -> DataFrame:
    """Add features to series that are known to fit in one block."""

    def compute_features(table: pa.Table) -> pa.Table:
        return feature_columns.append_to(sort_group(table, order_by), BlockStartState())

    return df.groupBy(*keys).applyInArrow(
        compute_features, StructType([*df.schema, *feature_columns.fields])
    )


def compute_features_by_block(
    numbered_df: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    feature_columns: FeatureColumns,
) -> DataFrame:
    """Add features to series of any length, giving each block its overlap and EWMA summaries of all earlier rows."""
    group_keys = [*keys, "_block"]
    blocks_df = split_into_overlapping_blocks(
        numbered_df, block_rows, feature_columns.rows_before, feature_columns.rows_after
    )
    if len(feature_columns.features) > WIDE_FEATURE_THRESHOLD:
        # Repartition explicitly, or Spark would coalesce partitions based on their size before features are added.
        blocks_df = blocks_df.repartition(
            get_shuffle_partitions(blocks_df.sparkSession), *group_keys
        )
    schema = StructType([*blocks_df.schema, *feature_columns.fields])

    def compute_features(block: pa.Table, prefix_table: pa.Table | None) -> pa.Table:
        sorted_block = sort_group(block, ["_pos"])
        summaries = prefix_table["summary"][0].as_py() if prefix_table else []
        summaries_by_name = {
            ewma.name: EwmaSummary(*summary)
            for ewma, summary in zip(feature_columns.means, summaries)
        }
        return feature_columns.append_to(
            sorted_block,
            BlockStartState(sorted_block["_pos"][0].as_py(), summaries_by_name),
        )

    if not feature_columns.means:
        return drop_overlap_rows(
            blocks_df.groupBy(*group_keys).applyInArrow(
                lambda block: compute_features(block, None), schema
            )
        )
    summaries_df = _compute_block_prefix_summaries(
        numbered_df, keys, block_rows, feature_columns
    )
    return drop_overlap_rows(
        blocks_df.groupBy(*group_keys)
        .cogroup(summaries_df.groupBy(*group_keys))
        .applyInArrow(compute_features, schema)
    )


def _compute_block_prefix_summaries(
    numbered_df: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    feature_columns: FeatureColumns,
) -> DataFrame:
    next_block = expr(f"(_pos + {feature_columns.rows_before}) DIV {block_rows} + 1")
    segments_df = numbered_df.withColumn("_block", next_block).filter(
        f"_block * {block_rows} < _length"
    )
    summaries_df = summarize_segments(
        segments_df,
        [*keys, "_block"],
        "_pos",
        [(ewma.column, ewma.span) for ewma in feature_columns.means],
    )
    return accumulate_segments(
        summaries_df, keys, ["_block"], [ewma.span for ewma in feature_columns.means]
    )
