"""Per-series standardization (z-score scaling) of measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattloom.market import AREA
from wattloom.operators.joins import join_series_stats


def fit_scales(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = AREA
) -> DataFrame:
    """Compute each series' `<measure>_mean` and population `<measure>_std`, which is exactly 0 for a constant."""
    aggregations = []
    for name in measures:
        aggregations.append(expr(f"avg({name}) AS {name}_mean"))
        aggregations.append(
            expr(f"IF(min({name}) = max({name}), 0D, stddev_pop({name})) AS {name}_std")
        )
    return df.groupBy(*keys).agg(*aggregations)


def apply_scales(
    df: DataFrame,
    scales_df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Replace measures with their z-scores: 0 if constant when fitted, null if the series has no fitted scale."""
    z_scores = {
        name: expr(
            f"IF({name}_std = 0 AND {name} IS NOT NULL, 0D, try_divide({name} - {name}_mean, {name}_std))"
        )
        for name in measures
    }
    return (
        join_series_stats(df, scales_df, keys, "left")
        .withColumns(z_scores)
        .select(*df.columns)
    )
