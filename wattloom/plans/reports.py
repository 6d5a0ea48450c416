"""Jobs that produce the tables behind the price charts."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, create_map, lit

from wattloom.functions.calendar import build_calendar_fields, is_in_period
from wattloom.functions.clock import local_date, to_local_hour
from wattloom.market import AREA, COUNTRY, WEATHER_MEASURES
from wattloom.operators import summaries
from wattloom.operators.assemble import build_market_hours
from wattloom.operators.dedupe import deduplicate_by_timestamp
from wattloom.operators.enrich import with_calendar, with_holidays, with_tariff
from wattloom.operators.grid import aggregate_hourly
from wattloom.operators.series import Series
from wattloom.plans.frames import (
    materialize_market_counts,
    report_frame,
    prepare_report_rows,
)
from wattloom.plans.quality import assess_market_quality
from wattloom.session import run_concurrently
from wattloom.sources import schemas
from wattloom.sources.inputs import read_holidays, read_input, read_market_inputs
from wattloom.sources.tables import Warehouse

# Maps each profile name to the calendar fields used as its (color, x-axis) dimensions.
PROFILES = {
    "hourly": ("month", "hour"),
    "week": ("month", "dow"),
    "daily": ("year", "day"),
}
# Maps each measure in the weekday box plot to its dashboard report name.
WEEKDAY_BOXES = {"price": "dow_price_box", "net_load_proxy": "dow_net_load_box"}
# Named (year, month) filters; None matches any value.
DEFAULT_SELECTIONS = {
    "year": (2024, None),
    "month": (None, 10),
    "year_month": (2021, 6),
}
CUBE_DIMENSIONS = (
    "year",
    "month",
    "day",
    "dow",
    "hour",
    "tariff_period",
    "holiday_name",
)
CUBE_MEASURES = ("price", "demand_hourly_mean", "net_load_proxy", *WEATHER_MEASURES)


def tariff_mean_price(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Compute the mean price per area and tariff period, weighting every hour equally."""
    prices = read_input(spark, data_dir, schemas.PRICES).filter("price IS NOT NULL")
    hourly_prices = with_tariff(
        aggregate_hourly(prices, {"price": avg("price")}),
        read_holidays(spark, data_dir),
        country=country,
    )
    return hourly_prices.groupBy(*AREA, "tariff_period").agg(
        count("*").alias("n_hours"), avg("price").alias("mean_price")
    )


def ohlc_daily(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Compute OHLC price candles per area and local day, optionally filtered by local year, month or both."""
    return summaries.compute_candles(
        _read_deduped_prices(spark, data_dir).filter(is_in_period(year, month)),
        summaries.daily_period(),
    )


def ohlc_weekly(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Compute OHLC price candles per area and local week, flagging weeks that contain a holiday in `country`."""
    prices = _read_deduped_prices(spark, data_dir).filter(is_in_period(year, month))
    return summaries.compute_candles(
        with_holidays(prices, read_holidays(spark, data_dir), country),
        summaries.weekly_period(),
    )


def ohlc_holidays(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Build the holiday markers for the daily candlestick chart."""
    prices = read_input(spark, data_dir, schemas.PRICES).filter(
        is_in_period(year, month)
    )
    flagged_prices = with_holidays(prices, read_holidays(spark, data_dir), country)
    holiday_prices = deduplicate_by_timestamp(
        flagged_prices.filter("is_national_holiday = 1").drop("holiday_name")
    )
    return summaries.build_holiday_markers(
        summaries.compute_candles(holiday_prices, summaries.daily_period())
    )


def mean_profile(
    spark: SparkSession,
    data_dir: str,
    profiles: Mapping[str, tuple[str, str]] = PROFILES,
    y: str = "price",
    country: str = COUNTRY,
) -> DataFrame:
    """Average `y` by each named (color, x) pair. Defaults to (month, hour), (month, weekday) and (year, day)."""
    return summaries.compute_mean_profiles(
        _read_chart_rows(spark, data_dir, y, country), profiles, y
    )


def bar_profile(
    spark: SparkSession,
    data_dir: str,
    x: str = "hour",
    y: str = "price",
    country: str = COUNTRY,
) -> DataFrame:
    """Compute the mean of a measure by a calendar column, along with the bar chart's color scale."""
    return summaries.compute_bar_stats(
        _read_chart_rows(spark, data_dir, y, country), x, y
    )


def box_stats(
    spark: SparkSession,
    data_dir: str,
    x: str = "tariff_period",
    y: str = "price",
    country: str = COUNTRY,
) -> DataFrame:
    """Compute a measure's box plot statistics (quartiles, whiskers, outliers) by area and calendar column."""
    if y != "price":
        return summaries.boxes(
            Series.of(report_frame(spark, data_dir, country)), [x], y
        )
    prices = Series.stored(read_input(spark, data_dir, schemas.PRICES))
    enriched_prices = prices.transform(
        partial(with_calendar, calendar=read_holidays(spark, data_dir), country=country)
    )
    return summaries.boxes(enriched_prices, [x])


def dual_box_stats(
    spark: SparkSession,
    data_dir: str,
    x: str = "dow",
    measures: Sequence[str] = tuple(WEEKDAY_BOXES),
    country: str = COUNTRY,
) -> DataFrame:
    """Compute box plot statistics for several measures. Defaults to price and net load by weekday."""
    return summaries.compute_box_stats_by_measure(
        Series.of(report_frame(spark, data_dir, country)), [x], measures
    )


def market_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    measures: Sequence[str] = CUBE_MEASURES,
    country: str = COUNTRY,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Write `market_cube`, a pre-aggregated table that can serve any profile, bar chart or box plot.

    For each area, it contains the count and mean of every measure by each dimension and pair of dimensions, plus box
    plot statistics for single dimensions. The input is `report_frame`, optionally filtered by local year, month or
    both. A rerun overwrites the table.
    """
    report_df = report_frame(spark, data_dir, country).filter(is_in_period(year, month))
    return Warehouse(spark, out_dir).publish(
        "market_cube", summaries.build_cube(report_df, dimensions, measures)
    )


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of all raw demand readings per area and hour of day, within 1% rank error."""
    readings = read_input(spark, data_dir, schemas.DEMAND).withColumn(
        "hour", to_local_hour()
    )
    return summaries.compute_approx_quartiles(
        readings, [*AREA, "hour"], "demand_value", rank_error=0.01
    )


def approx_tariff_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price quartiles across all areas per year and tariff period, within 0.1% rank error."""
    prices_with_tariff = with_tariff(
        _read_deduped_prices(spark, data_dir), read_holidays(spark, data_dir)
    )
    prices_with_year = prices_with_tariff.withColumn("year", F.year(local_date()))
    quartiles = summaries.compute_approx_quartiles(
        prices_with_year, ["year", "tariff_period"], "price", rank_error=0.001
    )
    return quartiles.drop("lowest", "highest")


def ols_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate OLS regression of price on each weather measure and on demand, per area."""
    market = build_market_hours(*read_market_inputs(spark, data_dir))
    return summaries.fit_trend_lines(market, [*WEATHER_MEASURES, "demand_hourly_mean"])


def paired_series(
    spark: SparkSession,
    data_dir: str,
    variable: str = "wind_speed_100m",
    year: int | None = 2024,
    month: int | None = 12,
) -> DataFrame:
    """Return price and another market measure for a dual-axis chart. `month` is ignored unless `year` is set."""
    period_filter = is_in_period(year, month if year else None)
    market = build_market_hours(
        *(df.filter(period_filter) for df in read_market_inputs(spark, data_dir))
    )
    return market.select(*AREA, "ts", "price", variable)


def filter_period(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, tuple[int | None, int | None]] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return the price rows for each named selection: a local year, a month across all years, or a single month."""
    prices = read_input(spark, data_dir, schemas.PRICES)
    selection_dfs = [
        prices.filter(is_in_period(year, month)).select(
            lit(name).alias("selection"), "*"
        )
        for name, (year, month) in selections.items()
    ]
    return reduce(DataFrame.union, selection_dfs)


def dashboard_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Validate and clean the market data, then write the six chart tables. Only candles are limited to `year`.

    `market_quality` and `missing_hours` describe the data before cleaning. A rerun overwrites all
    tables. Returns the six reports in long format, one row per area, report, group and statistic.
    """
    warehouse = Warehouse(spark, out_dir)
    market = materialize_market_counts(spark, data_dir)
    _, reports = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "market_quality", assess_market_quality(warehouse, market)
        ),
        lambda: _publish_charts(
            warehouse, _build_chart_tables(market, read_holidays(spark, data_dir), year)
        ),
    )
    return _to_long_format(reports)


def _build_chart_tables(
    market: DataFrame, holidays: DataFrame, year: int
) -> dict[str, DataFrame]:
    report_df = with_tariff(
        prepare_report_rows(market).withColumns(build_calendar_fields()), holidays
    )
    series = Series.of(report_df)
    profiles = {
        f"{name}_profile": report_df.groupBy(*AREA, *dimensions).agg(
            avg("price").alias("mean")
        )
        for name, dimensions in PROFILES.items()
    }
    return profiles | {
        "tariff_box": summaries.boxes(series, ["tariff_period"]),
        "dow_box": summaries.compute_box_stats_by_measure(
            series, ["dow"], list(WEEKDAY_BOXES)
        ),
        "candles": summaries.compute_candles(
            report_df.filter(is_in_period(year)),
            summaries.daily_period(),
            order=["ts", "price"],
        ),
    }


def _publish_charts(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    writes = [partial(warehouse.publish, name, table) for name, table in tables.items()]
    return dict(zip(tables, run_concurrently(warehouse.spark, *writes)))


def _to_long_format(reports: dict[str, DataFrame]) -> DataFrame:
    def unpivot_report(
        table_name: str,
        group_cols: tuple[str, ...],
        stat_cols: list[str],
        report_name: Column | None = None,
    ) -> DataFrame:
        labels = {
            "report": lit(table_name) if report_name is None else report_name,
            "grp": concat_ws("/", *group_cols),
        }
        labeled_df = (
            reports[table_name]
            .withColumns(labels)
            .withColumnRenamed("n_outliers", "outliers")
        )
        return labeled_df.unpivot([*AREA, *labels], stat_cols, "statistic", "value")

    box_stat_cols = [*summaries.QUARTILES, "whisker_low", "whisker_high", "outliers"]
    report_by_measure = create_map(
        *(lit(text) for pair in WEEKDAY_BOXES.items() for text in pair)
    )
    unpivoted_dfs = [
        *(
            unpivot_report(f"{name}_profile", dimensions, ["mean"])
            for name, dimensions in PROFILES.items()
        ),
        unpivot_report("tariff_box", ("tariff_period",), box_stat_cols),
        unpivot_report(
            "dow_box", ("dow",), box_stat_cols, report_by_measure[col("measure")]
        ),
        unpivot_report("candles", ("local_date",), ["open", "high", "low", "close"]),
    ]
    return reduce(DataFrame.union, unpivoted_dfs)


def _read_chart_rows(
    spark: SparkSession, data_dir: str, measure: str, country: str
) -> DataFrame:
    """Return deduplicated prices with calendar columns, or `report_frame` for any other measure."""
    if measure != "price":
        return report_frame(spark, data_dir, country)
    return with_calendar(
        _read_deduped_prices(spark, data_dir), read_holidays(spark, data_dir), country
    )


def _read_deduped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_timestamp(read_input(spark, data_dir, schemas.PRICES))
