"""DuckDB SQL equivalents of the chart report jobs."""

from wattloom.plans.common_sql import (
    HOUR,
    DEDUPED_PRICES,
    NON_NULL_PRICES,
    MARKET_HOURS,
    PRICES,
    REPORT_ROWS,
    WEATHER_COLUMNS_SQL,
    with_calendar,
)

_PRICES_WITH_CALENDAR = with_calendar(NON_NULL_PRICES)
_PROFILES = (
    ("hourly", "month", "hour"),
    ("week", "month", "dow"),
    ("daily", "year", "day"),
)
_OHLC_AGGREGATES = """first(price ORDER BY ts, price) FILTER (price IS NOT NULL) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, price) FILTER (price IS NOT NULL) AS close"""


def _box_stats_query(relation: str, group_cols: str, value_col: str) -> str:
    return f"""SELECT {group_cols}, count(*) AS n, q1, median, q3, min({value_col}) FILTER (inside) AS whisker_low,
            max({value_col}) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
        FROM (SELECT *, {value_col} BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
            FROM (SELECT *, quantile_cont({value_col}, 0.25) OVER box AS q1, quantile_cont({value_col}, 0.5) OVER box AS median,
                    quantile_cont({value_col}, 0.75) OVER box AS q3
                FROM {relation} WHERE {value_col} IS NOT NULL WINDOW box AS (PARTITION BY {group_cols})))
        GROUP BY ALL"""


_HOURLY_MEANS = f"""(SELECT geo_id, {HOUR} AS ts, avg(price) AS price
    FROM {PRICES} WHERE price IS NOT NULL GROUP BY 1, 2)"""
TARIFF_MEAN_PRICES = f"""SELECT geo_id, tariff_period, count(*) AS n_hours, avg(price) AS mean_price
    FROM {with_calendar(_HOURLY_MEANS)} GROUP BY 1, 2"""

DAILY_CANDLES = f"SELECT geo_id, local_date, {_OHLC_AGGREGATES}, count(*) AS n FROM {_PRICES_WITH_CALENDAR} GROUP BY 1, 2"

WEEKLY_CANDLES = f"""SELECT geo_id, CAST(date_trunc('week', local_date) AS DATE) + 6 AS week_end, {_OHLC_AGGREGATES},
        count(price) AS n, max(is_national_holiday) AS is_holiday
    FROM {with_calendar(DEDUPED_PRICES)} GROUP BY 1, 2 HAVING n > 0"""

HOLIDAY_MARKERS = f"""SELECT geo_id, local_date, max(price) AS high, 1.01 * high AS marker,
        strftime(local_date, '%Y-%m-%d (Holiday)') AS label
    FROM {_PRICES_WITH_CALENDAR} WHERE is_national_holiday = 1 GROUP BY 1, 2"""

MEAN_PROFILES = " UNION ALL ".join(
    f"""SELECT geo_id, '{name}' AS profile, {color} AS color, {x} AS x, count(*) AS n, avg(price) AS mean_price
    FROM {_PRICES_WITH_CALENDAR} GROUP BY ALL"""
    for name, color, x in _PROFILES
)

HOURLY_BARS = f"""SELECT *, least(40, min(mean_price) OVER area) AS scale_min, max(mean_price) OVER area AS scale_max
    FROM (SELECT geo_id, hour, avg(price) AS mean_price FROM {_PRICES_WITH_CALENDAR} GROUP BY 1, 2)
    WINDOW area AS (PARTITION BY geo_id)"""

TARIFF_BOXES = _box_stats_query(_PRICES_WITH_CALENDAR, "geo_id, tariff_period", "price")

WEEKDAY_BOXES = _box_stats_query(
    f"(SELECT * FROM {REPORT_ROWS} UNPIVOT (reading FOR measure IN (price, net_load_proxy)))",
    "geo_id, dow, measure",
    "reading",
)

TREND_LINES = f"""SELECT geo_id, variable, count(*) AS n,
        CASE WHEN min(x) < max(x) THEN if(min(price) = max(price), 0, regr_slope(price, x)) END AS slope,
        avg(price) - slope * avg(x) AS intercept,
        CASE WHEN min(x) < max(x) AND min(price) < max(price) THEN pow(corr(price, x), 2) END AS r2
    FROM {MARKET_HOURS} UNPIVOT (x FOR variable IN ({WEATHER_COLUMNS_SQL}, demand_hourly_mean))
    WHERE price IS NOT NULL GROUP BY 1, 2"""

PRICE_WIND_PAIRS = f"""SELECT geo_id, ts, price, wind_speed_100m FROM {with_calendar(MARKET_HOURS)}
    WHERE year = 2024 AND month = 12"""

SELECTED_PERIODS = " UNION ALL ".join(
    f"SELECT '{name}' AS selection, row_id, geo_id, ts, price FROM {with_calendar(PRICES)} WHERE {predicate}"
    for name, predicate in (
        ("year", "year = 2024"),
        ("month", "month = 10"),
        ("year_month", "year = 2021 AND month = 6"),
    )
)

_DASHBOARD_PROFILES = [
    f"""SELECT geo_id, '{name}_profile' AS report, {color} || '/' || {x} AS grp, 'mean' AS statistic,
        avg(price) AS value
    FROM frame GROUP BY ALL"""
    for name, color, x in _PROFILES
]
_DASHBOARD_BOXES = [
    f"""SELECT geo_id, '{report}', CAST({dimension} AS VARCHAR), statistic, value
    FROM (SELECT *, CAST(n_outliers AS DOUBLE) AS outliers FROM ({_box_stats_query("frame", f"geo_id, {dimension}", measure)}))
    UNPIVOT (value FOR statistic IN (q1, median, q3, whisker_low, whisker_high, outliers))"""
    for report, dimension, measure in (
        ("tariff_box", "tariff_period", "price"),
        ("dow_price_box", "dow", "price"),
        ("dow_net_load_box", "dow", "net_load_proxy"),
    )
]
_DASHBOARD_CANDLES = f"""SELECT geo_id, 'candles', CAST(local_date AS VARCHAR), statistic, value
    FROM (SELECT geo_id, local_date, {_OHLC_AGGREGATES} FROM frame WHERE year = 2024 GROUP BY 1, 2)
    UNPIVOT (value FOR statistic IN (open, high, low, close))"""

DASHBOARD = f"""WITH frame AS MATERIALIZED {REPORT_ROWS}
    {" UNION ALL ".join([*_DASHBOARD_PROFILES, *_DASHBOARD_BOXES, _DASHBOARD_CANDLES])}"""

_DIMENSIONS = ("year", "month", "day", "dow", "hour", "tariff_period", "holiday_name")
_AXES = ", ".join(
    f"({index}, '{name}', CAST({name} AS VARCHAR))"
    for index, name in enumerate(_DIMENSIONS)
)

CHART_CUBE = f"""WITH readings AS (
        UNPIVOT {REPORT_ROWS} ON price, demand_hourly_mean, net_load_proxy, {WEATHER_COLUMNS_SQL} INTO NAME y VALUE reading),
    singles AS (SELECT * FROM readings, LATERAL (VALUES {_AXES}) axis(x_place, x, x_value)),
    means AS (
        SELECT geo_id, x, x_value, 'all' AS color, 'all' AS color_value, y, count(*) AS n, avg(reading) AS mean
        FROM singles GROUP BY ALL)
    SELECT * FROM means JOIN ({_box_stats_query("singles", "geo_id, x, x_value, y", "reading")}) USING (geo_id, x, x_value, y, n)
    UNION ALL BY NAME
    SELECT geo_id, x, x_value, color, color_value, y, count(*) AS n, avg(reading) AS mean
    FROM singles, LATERAL (VALUES {_AXES}) axis(place, color, color_value) WHERE place < x_place GROUP BY ALL"""
