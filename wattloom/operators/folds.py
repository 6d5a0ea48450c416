"""Forecast origins, targets and expanding-window cross-validation folds."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    size,
    when,
)

from wattloom.market import N_FOLDS, HORIZON
from wattloom.operators.series import Series
from wattloom.operators.windows import targets


def with_targets(
    series: Series, column: str = "price", horizon: int = HORIZON
) -> Series:
    """Add the next `horizon` values as target columns, dropping each series' trailing rows that lack a full horizon."""
    labeled_series = series.numbered().with_features(
        targets(column, range(1, horizon + 1))
    )
    return labeled_series.transform(
        lambda df: df.filter(f"pos + {horizon} < series_rows").drop(
            "pos", "series_rows"
        )
    )


def origins(series: Series, column: str = "price", horizon: int = HORIZON) -> Series:
    """Return the rows usable for training or testing: those whose next `horizon` values (`target`) are all non-null."""

    def build_target(window: WindowSpec) -> dict[str, Column]:
        return {"target": collect_list(column).over(window.rowsBetween(1, horizon))}

    return series.with_windows(build_target, after=horizon).transform(
        lambda df: df.filter(size("target") == horizon)
    )


def block_start(block: Column | int, n_rows: Column, n_folds: int = N_FOLDS) -> Column:
    """Return the start position of a test block, which equals its fold's training size before any gap."""
    return n_rows - (n_folds + 1 - lit(block)) * floor(n_rows / (n_folds + 1))


def with_fold_blocks(
    numbered_df: DataFrame, n_folds: int = N_FOLDS, gap: int = 0
) -> DataFrame:
    """Split each numbered series into blocks for expanding-window validation.

    Blocks 1 to `n_folds` are equal in size, and block 0 holds the remaining earliest rows. Fold `j` is tested
    on `block` j and trained on the first `n_train` rows: all rows before the block, minus the `gap`. Series
    with fewer rows than blocks are dropped.
    """
    n_rows = col("series_rows")
    block = col("block")
    return (
        numbered_df.filter(n_rows > n_folds)
        .withColumn("block", _block_index(col("pos"), n_folds))
        .withColumn(
            "n_train",
            greatest(
                when(block > 0, block_start(block, n_rows, n_folds) - gap), lit(0)
            ),
        )
    )


def with_first_training_fold(
    blocks_df: DataFrame, fold_column: str, n_folds: int = N_FOLDS, gap: int = 0
) -> DataFrame:
    """Add the first fold that trains on each row (all later folds do too), dropping rows never used for training.

    `gap` excludes that many rows before each test block. A gap of one horizon prevents leakage: no training
    target falls after the first test origin.
    """
    first_fold = _block_index(col("pos") + gap, n_folds) + 1
    return blocks_df.withColumn(fold_column, first_fold).filter(
        col(fold_column) <= n_folds
    )


def expand_training_folds(
    blocks_df: DataFrame, fold_column: str, n_folds: int = N_FOLDS, gap: int = 0
) -> DataFrame:
    """Explode each row into one row per fold that trains on it. See `with_first_training_fold`."""
    training_folds = explode(sequence(fold_column, lit(n_folds)))
    return with_first_training_fold(blocks_df, fold_column, n_folds, gap).withColumn(
        fold_column, training_folds
    )


def _block_index(position: Column, n_folds: int) -> Column:
    n_rows = col("series_rows")
    blocks_from_end = floor(
        (n_rows - 1 - position) / greatest(floor(n_rows / (n_folds + 1)), lit(1))
    )
    return greatest(n_folds - blocks_from_end, lit(0)).cast("int")
