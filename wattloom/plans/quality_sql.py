"""DuckDB SQL equivalents of the data quality jobs."""

from wattloom.market import MARKET_MEASURES, WEATHER_MEASURES
from wattloom.plans.common_sql import (
    SERIES_WINDOW,
    DEMAND,
    HOUR,
    MARKET_FRAME,
    PRICES,
    WEATHER,
    WEATHER_COLUMNS_SQL,
    format_each,
    build_hourly_grid,
    from_local_time,
    to_local_time,
)

_TABLES = (
    ("energy_prices", PRICES, ["price"]),
    ("energy_demand", DEMAND, ["demand_value"]),
    ("weather_data", WEATHER, WEATHER_MEASURES),
)

SERIES_BOUNDS = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_table, geo_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
        count(DISTINCT ts) AS n_instants, count(DISTINCT (ts, {", ".join(measures)})) AS n_distinct,
        n_rows - n_distinct AS n_duplicates
    FROM {relation} GROUP BY geo_id"""
    for name, relation, measures in _TABLES
)

_NULLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_table, geo_id, '{measure}' AS measure, count(*) AS n_rows,
        count(*) - count({measure}) AS n_null
    FROM {relation} GROUP BY geo_id"""
    for name, relation, measures in _TABLES
    for measure in measures
)
NULL_COUNTS = f"""SELECT *, CAST(sum(n_null) OVER (PARTITION BY source_table, geo_id) AS BIGINT) AS area_null_cells
    FROM ({_NULLS})"""

MISSING_PRICE_HOURS = f"SELECT * FROM {build_hourly_grid('energy_prices', 'ts')} EXCEPT SELECT geo_id, ts FROM energy_prices"

DEMAND_GAPS = f"""SELECT geo_id, ts + INTERVAL 1 HOUR AS gap_start, following - INTERVAL 1 HOUR AS gap_end,
        CAST((epoch(following) - epoch(ts)) / 3600 - 1 AS BIGINT) AS n_hours
    FROM (SELECT *, lead(ts) OVER ({SERIES_WINDOW}) AS following
        FROM (SELECT DISTINCT geo_id, {HOUR} AS ts FROM {DEMAND} WHERE demand_value IS NOT NULL AND ts IS NOT NULL))
    WHERE n_hours > 0"""

DAILY_COVERAGE = f"""WITH hours AS (
        SELECT geo_id, CAST({to_local_time()} AS DATE) AS local_date, {HOUR}, bool_or(p) AS p, bool_or(w) AS w, bool_or(d) AS d
        FROM (SELECT geo_id, ts, price IS NOT NULL AS p, false AS w, false AS d FROM {PRICES}
            UNION ALL SELECT geo_id, ts, false, coalesce({WEATHER_COLUMNS_SQL}) IS NOT NULL, false FROM {WEATHER}
            UNION ALL SELECT geo_id, ts, false, false, demand_value IS NOT NULL FROM {DEMAND})
        WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
    SELECT geo_id, local_date,
        CAST((epoch({from_local_time("local_date + 1")}) - epoch({from_local_time("local_date")})) / 3600 AS INT) AS expected_hours,
        CAST(count(*) FILTER (p) AS INT) AS price_hours, CAST(count(*) FILTER (w) AS INT) AS weather_hours,
        CAST(count(*) FILTER (d) AS INT) AS demand_hours,
        CAST(count(*) FILTER (p AND w AND d) AS INT) AS complete_hours
    FROM (SELECT geo_id,
            CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE) AS local_date
        FROM hours GROUP BY geo_id)
    LEFT JOIN hours USING (geo_id, local_date) GROUP BY 1, 2"""

DEMAND_EDGES = " UNION ALL ".join(
    f"""SELECT geo_id, '{edge}' AS edge,
        CAST(row_number() OVER ({SERIES_WINDOW} {direction}, row_id {direction}) AS INT) AS pos, row_id, ts, demand_value
    FROM {DEMAND} WHERE ts IS NOT NULL QUALIFY pos <= {limit}"""
    for edge, direction, limit in (("head", "ASC", 1), ("tail", "DESC", 1000))
)

MARKET_QUALITY = f"""WITH frame AS MATERIALIZED {MARKET_FRAME}
    SELECT geo_id, first_ts, last_ts, n_rows, coalesce(n_absent, 0) AS missing_hours,
        n_rows - n_distinct AS duplicate_rows, null_cells, clean_rows
    FROM (SELECT geo_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows FROM frame GROUP BY 1)
    JOIN (SELECT geo_id, count(*) AS n_distinct, CAST(sum(n_null) AS BIGINT) AS null_cells,
            count(*) FILTER (n_null = 0) AS clean_rows
        FROM (SELECT DISTINCT *, {format_each("CAST({} IS NULL AS INT)", MARKET_MEASURES, " + ")} AS n_null FROM frame)
        GROUP BY 1) USING (geo_id)
    LEFT JOIN (SELECT geo_id, count(*) AS n_absent
        FROM (SELECT * FROM {build_hourly_grid("frame", "ts")} EXCEPT SELECT geo_id, ts FROM frame)
        GROUP BY 1) USING (geo_id)"""
