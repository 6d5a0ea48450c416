"""DuckDB SQL equivalents of the feature and target jobs."""

from wattloom.market import WEATHER_MEASURES
from wattloom.plans.common_sql import (
    SERIES_WINDOW,
    HOUR,
    DEDUPED_DEMAND,
    DEDUPED_PRICES,
    DEDUPED_WEATHER,
    MARKET_HOURS,
    WEATHER,
    resample_hourly_prices,
    format_each,
    aggregate_hourly_demand,
    to_local_time,
    with_calendar,
    with_exponential_means,
    with_net_load,
)

_DISTANCES = (0, 1, 8, 16, 24, 48, 72, 168, 336)
_WINDOW_SIZES = (24, 168, 336)
_PRICES_WITH_CALENDAR = with_calendar("energy_prices")
_PRICE_LAGS = format_each("lag(price, {0} + 1) OVER w AS price_lag_{0}_sh1", _DISTANCES)


def _select_over_series(columns: str, relation: str = DEDUPED_PRICES) -> str:
    return f"SELECT geo_id, ts, {columns} FROM {relation} WINDOW w AS ({SERIES_WINDOW})"


def _rolling_aggregate(agg_func: str, column: str, size: int) -> str:
    over_clause = f"OVER (w ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
    return f"if(count({column}) {over_clause} = {size}, {agg_func}({column}) {over_clause}, NULL)"


CALENDAR_FIELDS = f"SELECT row_id, geo_id, ts, year, month, dow, woy, day, hour, is_weekend FROM {_PRICES_WITH_CALENDAR}"

REGIME_FLAGS = f"""SELECT row_id, geo_id, ts, is_covid, is_covid_lockdown, market_crisis_2022, war_shock,
        iberian_exception
    FROM {_PRICES_WITH_CALENDAR}"""

HOLIDAY_FIELDS = f"SELECT row_id, geo_id, ts, is_national_holiday, holiday_name FROM {_PRICES_WITH_CALENDAR}"

TARIFF_BANDS = f"SELECT row_id, geo_id, ts, tariff_period FROM {_PRICES_WITH_CALENDAR}"

NET_LOAD = f"""SELECT geo_id, ts, demand_hourly_mean, renewable_potential_proxy, net_load_proxy
    FROM {with_net_load(f"(SELECT * FROM {DEDUPED_WEATHER} LEFT JOIN {aggregate_hourly_demand()} USING (geo_id, ts))")}"""

DETERMINISTIC_TERMS = f"""SELECT geo_id, ts, CAST(1 AS DOUBLE) AS const, CAST(elapsed + 1 AS DOUBLE) AS trend,
        {format_each("CAST(elapsed % 24 = {0} - 1 AS DOUBLE) AS s_{0}", range(2, 25))},
        {format_each("sin({0} * angle) AS sin_{0}, cos({0} * angle) AS cos_{0}", (1, 2, 3))}
    FROM (SELECT *, date_diff('hour', first(clock) OVER ({SERIES_WINDOW}), clock) AS elapsed,
            2 * pi() * hour(clock) / 24 AS angle
        FROM (SELECT DISTINCT geo_id, ts, date_trunc('hour', {to_local_time()}) AS clock FROM energy_prices))"""

_STANDARD_SCORE = """if(min({0}) OVER area = max({0}) OVER area, {0} - {0},
    ({0} - avg({0}) OVER area) / stddev_pop({0}) OVER area) AS {0}"""
STANDARDIZED_WEATHER = f"""SELECT row_id, geo_id, ts, {format_each(_STANDARD_SCORE, WEATHER_MEASURES)}
    FROM {WEATHER} WINDOW area AS (PARTITION BY geo_id)"""

FEATURE_STATE = f"""SELECT geo_id, min({HOUR}) AS first_ts, max({HOUR}) AS last_ts, count(DISTINCT {HOUR}) AS n_hours,
        max(solar_radiation) AS solar_max, max(wind_speed_100m) AS wind_max
    FROM {MARKET_HOURS} GROUP BY 1"""

PRICE_LAGS = _select_over_series(_PRICE_LAGS)

PRICE_DIFFS = _select_over_series(
    format_each(
        "lag(price) OVER w - lag(price, {0} + 1) OVER w AS price_diff_{0}_shifted_1",
        _DISTANCES,
    )
)

EXPONENTIAL_PRICE_MEANS = _select_over_series(
    format_each("lag(y{0}) OVER w AS price_exp_roll_{0}_mean_sh1", _WINDOW_SIZES),
    with_exponential_means(
        DEDUPED_PRICES, "price", {f"y{span}": span for span in _WINDOW_SIZES}
    ),
)

ROLLING_PRICE_MEDIANS = _select_over_series(
    ", ".join(
        f"{_rolling_aggregate('median', 'price', size)} AS price_roll_{size}_median_sh1"
        for size in _WINDOW_SIZES
    )
)

ROLLING_PRICE_DEVIATIONS = _select_over_series(
    ", ".join(
        f"{_rolling_aggregate('stddev_samp', 'price', size)} AS price_roll_{size}_std_sh1"
        for size in _WINDOW_SIZES
    )
)

DEMAND_WINDOWS = _select_over_series(
    f"""lag(demand_value, 337) OVER w AS lag_336, {_rolling_aggregate("median", "demand_value", 24)} AS median_24,
        {_rolling_aggregate("stddev_samp", "demand_value", 24)} AS std_24, lag(y) OVER w AS ewma_336""",
    with_exponential_means(DEDUPED_DEMAND, "demand_value", {"y": 336}),
)

HOUR_ALIGNED_LAGS = _select_over_series(
    f"price, {_PRICE_LAGS}, lead(price) OVER w AS price_h1, lead(price, 24) OVER w AS price_h24",
    resample_hourly_prices(DEDUPED_PRICES),
)

PRICE_TARGETS = f"""{_select_over_series(format_each("lead(price, {0}) OVER w AS price_h{0}", range(1, 25)))}
    QUALIFY lead(ts, 24) OVER w IS NOT NULL"""

TIME_FOLDS = f"""SELECT geo_id, ts, pos, CAST(if(pos < n - 5 * m, 0, 1 + (pos - (n - 5 * m)) // m) AS INT) AS block,
        if(block = 0, 0, n - (6 - block) * m) AS n_train
    FROM (SELECT *, row_number() OVER ({SERIES_WINDOW}) - 1 AS pos, count(*) OVER (PARTITION BY geo_id) AS n, n // 6 AS m
        FROM {DEDUPED_PRICES})
    WHERE n >= 6"""
