"""Shard a corpus by proportional stratified interleaving, so each shard matches the overall data mixture."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wattloom.scratch import materialize
from wattloom.session import get_shuffle_partitions

RANGES_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    id_column: str = "doc_id",
    stratum: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` number and `slot`, the row's consecutive position within its shard.

    Rows are ranked within each stratum by a seeded hash. Sorting globally by rank divided by stratum size spreads
    every stratum evenly, and the sorted rows are split into equal shards. Shard sizes differ by at most one row, and
    any contiguous range of a shard also matches the overall mixture. The result depends only on the rows and the seed.

    Null is treated as a separate stratum. Rows with null or duplicate ids are assigned slots as usual, and empty
    input gives empty output. All columns are shuffled twice, so include wide columns only if they will be written.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_struct = struct(df.drop("shard", "slot")["*"])
    hashed_df = df.select(
        row_struct.alias("row"),
        xxhash64(lit(seed), col(stratum), col(stratum).isNull()).alias("stratum"),
        _hash_to_unit_interval(xxhash64(lit(seed), col(id_column))).alias("draw"),
        xxhash64(row_struct.cast("string")).alias("content"),
    )
    ranked_df = _with_group_rank(
        materialize(hashed_df), ["stratum"], "draw", ["content"]
    )
    # Add a per-stratum offset; otherwise all single-row strata would land in the middle shard.
    fraction = (col("rank") + _hash_to_unit_interval(col("stratum"))) / col("total")
    fractions_df = materialize(
        ranked_df.select(
            "row", "stratum", fraction.alias("fraction"), lit(0).alias("corpus")
        )
    )
    globally_ranked_df = _with_group_rank(
        fractions_df, ["corpus"], "fraction", ["stratum"]
    )
    return globally_ranked_df.withColumn(
        "shard", expr(f"rank * {n_shards} DIV total")
    ).select(
        "row.*",
        col("shard").cast("int"),
        expr(f"rank - (shard * total + {n_shards - 1}) DIV {n_shards}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 11) / float(1 << 53)


def _with_group_rank(
    df: DataFrame, keys: Sequence[str], order_column: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` per group, ordered by a column uniform on [0, 1), and the group size as `total`.

    Rows are ranked within narrow buckets of that column, so no task processes a whole group, only its bucket counts.
    """
    n_buckets = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("range", floor(col(order_column) * n_buckets))
    group_window = Window.partitionBy(*keys)
    counts_df = bucketed_df.groupBy(*keys, "range").count()
    offsets_df = counts_df.select(
        *keys,
        "range",
        (F.sum("count").over(group_window.orderBy("range")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    row_num = row_number().over(
        Window.partitionBy(*keys, "range").orderBy(order_column, *tiebreakers)
    )
    return bucketed_df.join(offsets_df.hint("merge"), [*keys, "range"]).withColumn(
        "rank", col("before") + row_num - 1
    )
