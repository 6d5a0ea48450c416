"""DuckDB SQL equivalents of the hourly frame jobs."""

from wattloom.plans.common_sql import (
    AS_OF,
    HISTORY_START,
    DEDUPED_PRICES,
    DEDUPED_WEATHER,
    MARKET_FRAME,
    REPORT_ROWS,
    WEATHER_COLUMNS_SQL,
    resample_hourly_prices,
    build_hourly_grid,
    aggregate_hourly_demand,
    from_local_time,
)

MEAN_HOURLY_DEMAND = f"SELECT geo_id, ts, demand_hourly_mean AS demand_value FROM {aggregate_hourly_demand()}"

DENSE_HOURLY_PRICES = f"SELECT * FROM {resample_hourly_prices(DEDUPED_PRICES)}"

DENSE_HOURLY_DEMAND = f"""SELECT * REPLACE (coalesce(n, 0) AS n)
    FROM {build_hourly_grid("energy_demand")} LEFT JOIN {aggregate_hourly_demand()} USING (geo_id, ts)"""

TRAINING_FRAME = f"SELECT * FROM {MARKET_FRAME}"

SCORING_FRAME = f"""SELECT geo_id, ts, {WEATHER_COLUMNS_SQL}, price, d.* EXCLUDE (geo_id, ts, n)
    FROM {DEDUPED_WEATHER}
    LEFT JOIN (SELECT * FROM {DEDUPED_PRICES} WHERE ts <= {AS_OF}) USING (geo_id, ts)
    LEFT JOIN (SELECT * FROM {aggregate_hourly_demand()} WHERE ts <= {AS_OF}) d USING (geo_id, ts)
    WHERE ts BETWEEN {HISTORY_START} AND {from_local_time("'2024-12-31 23:00'")}"""

REPORT_FRAME = f"""SELECT * EXCLUDE (local_date, renewable_potential_proxy, net_load_proxy, tariff_period),
        renewable_potential_proxy, net_load_proxy, tariff_period
    FROM {REPORT_ROWS}"""
