"""Aggregations for charts: OHLC candles, mean profiles, box plots, quartiles and trend lines."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    date_add,
    expr,
    first,
    inline,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
    weekday,
    when,
)

from wattloom.functions.clock import local_date
from wattloom.market import AREA, ZONE
from wattloom.operators.cells import (
    FENCE_TOLERANCE,
    QUARTILES,
    WHISKER_IQR_MULTIPLIER,
    Cells,
)
from wattloom.operators.series import Series

HOLIDAY_MARKER_HEIGHT = 1.01
MAX_COLOR_SCALE_START = 40.0
NO_COLOR = "all"


def daily_period(zone: str = ZONE) -> Column:
    """Return the grouping column for daily candles: the local date."""
    return local_date(zone=zone).alias("local_date")


def weekly_period(zone: str = ZONE) -> Column:
    """Return the grouping column for weekly candles: the last date of each Monday-to-Sunday week."""
    day = local_date(zone=zone)
    return date_add(day, 6 - weekday(day)).alias("week_end")


def compute_candles(
    df: DataFrame,
    period: Column,
    keys: Sequence[str] = AREA,
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Compute open, high, low, close and count `n` of the non-null prices, for each period that has any.

    If the input has an `is_national_holiday` column, `is_holiday` flags periods where any row has it set.
    """
    sort_key = when(
        col("price").isNotNull(), struct(*order) if len(order) > 1 else col(order[0])
    )
    holiday_aggs = (
        [F.max("is_national_holiday").alias("is_holiday")]
        if "is_national_holiday" in df.columns
        else []
    )
    summary_df = df.groupBy(*keys, period).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        count("price").alias("n"),
        *holiday_aggs,
    )
    return summary_df.filter("n > 0")


def build_holiday_markers(
    daily_candles_df: DataFrame, keys: Sequence[str] = AREA
) -> DataFrame:
    """Return the position and label of each holiday marker on a daily candlestick chart."""
    return daily_candles_df.filter("is_holiday = 1").select(
        *keys,
        "local_date",
        "high",
        (col("high") * HOLIDAY_MARKER_HEIGHT).alias("marker"),
        concat(col("local_date").cast("string"), lit(" (Holiday)")).alias("label"),
    )


def compute_mean_profiles(
    df: DataFrame,
    profiles: Mapping[str, tuple[str, str]],
    value_col: str = "price",
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Compute count and mean for several named profiles in one pass, each grouped by its (`color`, `x`) columns."""
    axes = array(
        *(
            struct(
                lit(name).alias("profile"), col(color).alias("color"), col(x).alias("x")
            )
            for name, (color, x) in profiles.items()
        )
    )
    points_df = df.select(*keys, value_col, inline(axes)).dropna()
    return points_df.groupBy(*keys, "profile", "color", "x").agg(
        count("*").alias("n"), avg(value_col).alias(f"mean_{value_col}")
    )


def compute_bar_stats(
    df: DataFrame, x: str, value_col: str = "price", keys: Sequence[str] = AREA
) -> DataFrame:
    """Compute the mean of `value_col` by the low-cardinality column `x`, with the chart's colour scale bounds."""
    mean_col = f"mean_{value_col}"
    series_window = Window.partitionBy(*keys)
    means_df = (
        df.dropna(subset=[x, value_col])
        .groupBy(*keys, x)
        .agg(avg(value_col).alias(mean_col))
    )
    return means_df.withColumns(
        {
            "scale_min": least(
                F.min(mean_col).over(series_window), lit(MAX_COLOR_SCALE_START)
            ),
            "scale_max": F.max(mean_col).over(series_window),
        }
    )


def boxes(
    series: Series,
    by: Sequence[str],
    value_col: str = "price",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each `by` group within each series.

    Quartiles interpolate between the two values around position `p * (n - 1)`. They are selected by
    rank, because Spark's exact `percentile` would hold all values of a group in one task's memory.
    `extra_aggs` lists additional aggregations over the same groups.
    """
    non_null_series = series.transform(
        lambda df: df.select(*series.keys, *by, value_col, "ts").dropna()
    )
    ranked_series = non_null_series.subdivide(by, [value_col, "ts"]).numbered()
    interpolation_bounds, quartiles = {}, {}
    for name, quantile in QUARTILES.items():
        rank_sql = f"({quantile}D * (series_rows - 1))"
        for rounding in ("floor", "ceil"):
            interpolation_bounds[f"_{name}_{rounding}"] = expr(
                f"max(IF(pos = {rounding}{rank_sql}, `{value_col}`, NULL))"
            )
        quartiles[name] = expr(
            f"_{name}_floor + ({rank_sql} % 1) * (_{name}_ceil - _{name}_floor)"
        )
    quartiles_df = ranked_series.with_totals(interpolation_bounds).frame.withColumns(
        quartiles
    )

    fence_offset = expr("q3 - q1") * WHISKER_IQR_MULTIPLIER + FENCE_TOLERANCE
    inlier = when(
        col(value_col).between(col("q1") - fence_offset, col("q3") + fence_offset),
        col(value_col),
    )
    return quartiles_df.groupBy(*ranked_series.keys).agg(
        count("*").alias("n"),
        *(first(name).alias(name) for name in QUARTILES),
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        count_if(inlier.isNull()).alias("n_outliers"),
        *extra_aggs,
    )


def compute_box_stats_by_measure(
    series: Series, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute `boxes` for several measures at once, identified by a `measure` column."""
    unpivoted = series.transform(
        lambda df: df.unpivot(
            [*series.keys, "ts", *by], list(measures), "measure", "value"
        )
    )
    return boxes(unpivoted, [*by, "measure"], "value")


def build_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Compute count and mean of each measure `y` by every dimension `x` and every dimension pair (`color`, `x`).

    Dimension values are cast to strings, and single dimensions also get box plot statistics. Rows are partitioned
    by series or block before they are exploded, so only aggregates are shuffled after that. Pairs are aggregated
    for all measures at once and only then unpivoted.
    """
    if not dimensions or not measures:
        raise ValueError("A cube needs at least one dimension and one measure.")

    def build_axis_columns(axis: str, dimension: str) -> list[Column]:
        return [
            lit(dimension).alias(axis),
            col(dimension).cast("string").alias(f"{axis}_value"),
        ]

    group_cols = [*keys, "x", "x_value", "color", "color_value"]
    pairs = [
        struct(*build_axis_columns("x", x), *build_axis_columns("color", color))
        for color, x in combinations(dimensions, 2)
    ]
    means = [
        struct(lit(y).alias("y"), count(y).alias("n"), avg(y).alias("mean"))
        for y in measures
    ]

    def append_pair_stats(box_stats_df: DataFrame, side_df: DataFrame) -> DataFrame:
        color_defaults = dict.fromkeys(["color", "color_value"], lit(NO_COLOR))
        single_dim_df = box_stats_df.withColumns(
            color_defaults | {"mean": expr("total / n")}
        )
        if not pairs:
            return single_dim_df
        pairs_df = side_df.select(*keys, *measures, inline(array(*pairs))).dropna(
            subset=["x_value", "color_value"]
        )
        wide_df = pairs_df.groupBy(*group_cols).agg(array(*means).alias("means"))
        return single_dim_df.unionByName(
            wide_df.select(*group_cols, inline("means")).filter("n > 0"),
            allowMissingColumns=True,
        )

    cells = Cells(keys, dimensions, measures)
    series = Series.of(
        df.select(*dict.fromkeys([*keys, "ts", *dimensions, *measures])), keys
    )
    summary_df = series.summarize(
        lambda short_df: append_pair_stats(cells.boxes(short_df), short_df),
        lambda long_df: append_pair_stats(cells.boxes_of_blocks(long_df), long_df),
    )
    return summary_df.select(
        *group_cols,
        "y",
        "n",
        "mean",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def compute_approx_quartiles(
    df: DataFrame, by: Sequence[str], value_col: str, rank_error: float
) -> DataFrame:
    """Compute exact `n`, `lowest` and `highest`, and quartiles whose rank is off by at most `rank_error * n`.

    Each task reduces its rows to a small mergeable sketch per group, so this scales to groups of any size.
    """
    quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), accuracy=int(4 / rank_error)
    )
    summary_df = (
        df.dropna(subset=[*by, value_col])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            quartiles.alias("_found"),
        )
    )
    return summary_df.withColumns(
        {name: col("_found")[i] for i, name in enumerate(QUARTILES)}
    ).drop("_found")


def fit_trend_lines(
    df: DataFrame,
    variables: Sequence[str],
    value_col: str = "price",
    keys: Sequence[str] = AREA,
) -> DataFrame:
    """Fit a least-squares regression of `value_col` on each variable. Coefficients are null for a constant variable."""
    pairs_df = df.unpivot([*keys, value_col], list(variables), "variable", "x").dropna()
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min(value_col) < F.max(value_col)
    return pairs_df.groupBy(*keys, "variable").agg(
        count("*").alias("n"),
        when(x_varies & y_varies, regr_slope(value_col, "x"))
        .when(x_varies, 0.0)
        .alias("slope"),
        when(x_varies & y_varies, regr_intercept(value_col, "x"))
        .when(x_varies, F.min(value_col))
        .alias("intercept"),
        when(
            x_varies & y_varies, regr_slope(value_col, "x") * regr_slope("x", value_col)
        ).alias("r2"),
    )
