"""Skew-aware window operations on series of very different lengths."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count, desc, expr, lit, row_number

from wattloom.market import AREA
from wattloom.operators.blocks import (
    compute_features_by_block,
    compute_features_by_group,
    with_series_position,
    split_into_overlapping_blocks,
    drop_overlap_rows,
)
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.joins import join_series_stats
from wattloom.operators.windows import Feature, FeatureColumns
from wattloom.scratch import checkpoint, checkpoint_partitioned
from wattloom.session import get_shuffle_partitions

BLOCK_ROWS_SETTING = "spark.wattloom.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
MAX_LISTED_SERIES = 10_000
MIN_PARTITION_ROWS = 10_000

Transform = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class Series:
    """A collection of series, partitioned so that no group of rows in a task exceeds one block.

    A window partitioned by series is the cheapest plan, but it puts a whole series into one task, so
    rows are first counted per series. Series that fit in a block are `short` and use that plan. `long` series
    are numbered by range partitioning and split into overlapping blocks. Both plans give the same rows,
    and `frame` unions the two sides. An empty side is None. If both have rows, `is_long` is the
    predicate on the keys that separates them.

    The session setting `spark.wattloom.blockRows` controls the block size.
    """

    short: DataFrame | None
    long: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]
    block_rows: int
    is_numbered: bool = False
    is_long: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] = AREA, order: Sequence[str] = ("ts",)
    ) -> Series:
        """Split a DataFrame into short and long series. Triggers one count job over the key columns."""
        block_rows = int(
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"
        counts_df = (
            df.selectExpr(f"{key_hash_sql} AS fingerprint")
            .groupBy("fingerprint")
            .count()
        )
        top_counts = counts_df.orderBy(desc("count")).take(MAX_LISTED_SERIES)
        long_hashes = [
            f"{key_hash}L"
            for key_hash, row_count in top_counts
            if row_count > block_rows
        ]
        is_long = None
        if not long_hashes:
            short_df, long_df = df, None
        elif len(long_hashes) == len(top_counts):
            short_df, long_df = None, df
        else:
            is_long = expr(f"{key_hash_sql} IN ({', '.join(long_hashes)})")
            short_df = df.filter(~is_long)
            long_df = df.filter(is_long)

        if short_df is not None and keys:
            # All later steps reuse this shuffle. The partition count is explicit because Spark would otherwise
            # coalesce partitions by shuffle size, which greatly underestimates the cost of those steps.
            num_partitions = get_shuffle_partitions(df.sparkSession)
            if len(top_counts) < MAX_LISTED_SERIES:
                short_row_count = sum(
                    row_count for _, row_count in top_counts if row_count <= block_rows
                )
                num_partitions = min(
                    num_partitions, short_row_count // MIN_PARTITION_ROWS + 2
                )
            short_df = short_df.repartition(num_partitions, *keys)
        return cls(
            short_df, long_df, tuple(keys), tuple(order), block_rows, is_long=is_long
        )

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str] = AREA) -> Series:
        """Build deduplicated series from a stored table, keeping the lowest `row_id` per series and timestamp."""
        return cls.of(df, keys).transform(
            lambda side_df: deduplicate_by_timestamp(side_df, keys).drop("row_id")
        )

    @property
    def frame(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (df for df in (self.short, self.long) if df is not None),
        )

    def saved(self) -> Series:
        """Checkpoint the short series with their partitioning, so that later jobs reuse the shuffle and sort."""
        if self.short is None:
            return self
        return replace(
            self,
            short=checkpoint_partitioned(
                self.short.sortWithinPartitions(*self.keys, *self.order)
            ),
        )

    def sides_of(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """Split another DataFrame with the same series keys into short-series and long-series rows."""
        if self.short is None or self.long is None:
            return (df, None) if self.long is None else (None, df)
        return df.filter(~self.is_long), df.filter(self.is_long)

    def transform(self, func: Transform) -> Series:
        """Apply a row-wise transformation, such as a filter, a projection or a lookup."""
        return replace(self._apply(func, func), is_numbered=False)

    def subdivide(self, by: Sequence[str], order: Sequence[str]) -> Series:
        """Add the `by` columns to the series keys and set a new sort order."""
        return replace(
            self, keys=(*self.keys, *by), order=tuple(order), is_numbered=False
        )

    def numbered(self) -> Series:
        """Add `pos`, the zero-based position in the series, and `series_rows`, the length of the series."""
        ordered_window = self._window()
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            "pos": row_number().over(ordered_window).cast("long") - 1,
            "series_rows": count("*").over(full_window),
        }

        def number_by_range(df: DataFrame) -> DataFrame:
            numbered_df = with_series_position(df.drop(*columns), self.keys, self.order)
            return numbered_df.withColumnsRenamed(
                {"_pos": "pos", "_length": "series_rows"}
            )

        return replace(
            self._apply(lambda df: df.withColumns(columns), number_by_range),
            is_numbered=True,
        )

    def with_totals(self, aggregations: Mapping[str, Column]) -> Series:
        """Add aggregates over the whole series to each of its rows."""
        series_window = Window.partitionBy(*self.keys)

        def aggregate_over_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: agg.over(series_window) for name, agg in aggregations.items()}
            )

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            stats_df = df.groupBy(*self.keys).agg(
                *(agg.alias(name) for name, agg in aggregations.items())
            )
            return join_series_stats(df, checkpoint(stats_df), self.keys)

        return self._apply(aggregate_over_window, aggregate_and_join)

    def with_windows(
        self, build_columns: WindowColumns, before: int = 0, after: int = 0
    ) -> Series:
        """Add Spark window columns whose frames span at most `before` preceding and `after` following rows."""

        def compute_by_block(df: DataFrame) -> DataFrame:
            blocks_df = split_into_overlapping_blocks(
                self._positions(df), self.block_rows, before, after
            )
            return drop_overlap_rows(
                blocks_df.withColumns(
                    build_columns(
                        Window.partitionBy(*self.keys, "_block").orderBy("_pos")
                    )
                )
            )

        return self._apply(
            lambda df: df.withColumns(build_columns(self._window())), compute_by_block
        )

    def with_features(self, features: Sequence[Feature] | FeatureColumns) -> Series:
        """Add window features in one pass, falling back to Python only if one has no efficient Spark function."""
        layout = (
            features
            if isinstance(features, FeatureColumns)
            else FeatureColumns(features)
        )
        if layout.is_native and not layout.means:
            return self.with_windows(layout.over, layout.rows_before, layout.rows_after)

        def compute_by_series(df: DataFrame) -> DataFrame:
            if layout.is_native:
                return df.withColumns(layout.over(self._window()))
            return compute_features_by_group(df, self.keys, self.order, layout)

        def compute_by_block(df: DataFrame) -> DataFrame:
            return compute_features_by_block(
                self._positions(df), self.keys, self.block_rows, layout
            )

        return self._apply(compute_by_series, compute_by_block)

    def in_blocks(self) -> DataFrame:
        """Return all rows with a `block` column holding the zero-based block index within each series."""

        def assign_blocks(df: DataFrame) -> DataFrame:
            return self._positions(df).select(
                *df.columns, expr(f"_pos DIV {self.block_rows} AS block")
            )

        return self._apply(
            lambda df: df.withColumn("block", lit(0).cast("long")), assign_blocks
        ).frame

    def summarize(
        self, aggregate_series: Transform, aggregate_blocks: Transform
    ) -> DataFrame:
        """Apply `aggregate_series` to short series, and `aggregate_blocks` to long ones partitioned by keys and `block`."""

        def summarize_long(df: DataFrame) -> DataFrame:
            blocks_df = replace(self, short=None).in_blocks()
            return aggregate_blocks(
                blocks_df.repartition(
                    get_shuffle_partitions(df.sparkSession), *self.keys, "block"
                )
            )

        return self._apply(aggregate_series, summarize_long).frame

    def _apply(self, transform_short: Transform, transform_long: Transform) -> Series:
        return replace(
            self,
            short=None if self.short is None else transform_short(self.short),
            long=None if self.long is None else transform_long(self.long),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _positions(self, long_df: DataFrame) -> DataFrame:
        if self.is_numbered:
            return long_df.selectExpr("*", "pos AS _pos", "series_rows AS _length")
        return with_series_position(long_df, self.keys, self.order)
