"""DuckDB reference queries for the expected streaming output after all input has been processed.

Streams that produce the same table as a batch job are checked against that job's reference query.
"""

from wattloom.plans.common_sql import (
    HOUR,
    DEDUPED_PRICES,
    PRICES,
    WEATHER,
    WEATHER_COLUMNS_SQL,
    format_each,
    aggregate_hourly_demand,
    with_exponential_means,
)
from wattloom.plans.monitoring_sql import SCORED_FORECASTS

_SPANS = (24, 168, 336)

HOURLY_DEMAND = f"SELECT * FROM {aggregate_hourly_demand()}"

MARKET_PAIRS = f"""SELECT p.row_id AS price_row_id, w.row_id AS weather_row_id, geo_id, ts, price, {WEATHER_COLUMNS_SQL}
    FROM {PRICES} p JOIN {WEATHER} w USING (geo_id, ts)"""

PRICE_STATE = f"""SELECT geo_id, count(*) AS n_rows, max(ts) AS last_ts,
        {format_each("last(y{0} ORDER BY ts) AS ewma_{0}", _SPANS)}
    FROM {with_exponential_means(DEDUPED_PRICES, "price", {f"y{span}": span for span in _SPANS})} GROUP BY 1"""

PRICE_WATERMARKS = f"""SELECT geo_id, max(hour) AS mark, count(*) FILTER (accepted) AS n_accepted,
        count(*) FILTER (NOT accepted) AS n_skipped, count(DISTINCT hour) - n_accepted AS lost_hours
    FROM (SELECT geo_id, {HOUR} AS hour, coalesce({HOUR} > max({HOUR}) OVER (
            PARTITION BY geo_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS accepted
        FROM energy_prices)
    GROUP BY 1"""

FORECAST_ERRORS = f"""SELECT geo_id, h, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM {SCORED_FORECASTS} GROUP BY 1, 2"""
