"""DuckDB SQL equivalents of the ingestion jobs."""

from wattloom.plans.common_sql import (
    AS_OF,
    DEMAND,
    HISTORY_START,
    HOUR,
    DEDUPED_DEMAND,
    PRICES,
    WEATHER,
    WEATHER_COLUMNS_SQL,
    resample_hourly_prices,
    format_each,
    deduplicate_by_timestamp,
    from_local_time,
    join_market_tables,
    nan_to_null,
)
from wattloom.sources.weather_feed import MEASURE_OF_ARRAY

_RESPONSES = """(SELECT *, CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS entries
    FROM (SELECT response_id, indicator_id, http_status, count(*) AS deliveries,
            json_extract(if(json_valid(body), body, NULL), '$.indicator.values') AS found
        FROM indicator_responses GROUP BY ALL))"""

_ENTRIES = rf"""(SELECT *, geo_id IS NOT NULL AND ts IS NOT NULL
        AND coalesce(json_type(entry, '$.value'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') AS is_sound
    FROM (SELECT response_id, CAST(place - 1 AS INT) AS pos, indicator_id, entry,
            if(json_type(entry, '$.geo_id') LIKE '%BIGINT', TRY_CAST(entry ->> 'geo_id' AS BIGINT), NULL) AS geo_id,
            entry ->> 'datetime' AS stamp,
            CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(if(regexp_matches(stamp, 'T.*[Z+-]'), stamp, stamp || 'Z') AS TIMESTAMPTZ) END AS ts,
            TRY_CAST(entry ->> 'value' AS DOUBLE) AS value
        FROM (SELECT response_id, indicator_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
            FROM {_RESPONSES} WHERE http_status = 200)))"""

INDICATOR_POINTS = f"""SELECT response_id, pos, indicator_id, geo_id, ts, value FROM {_ENTRIES}
    QUALIFY bool_and(is_sound) OVER (PARTITION BY response_id)"""

DEDUPED_POINTS = f"""SELECT indicator_id, geo_id, ts, value, response_id FROM ({INDICATOR_POINTS})
    QUALIFY row_number() OVER (PARTITION BY indicator_id, geo_id, ts ORDER BY response_id, pos) = 1"""

RESPONSE_AUDIT = f"""SELECT response_id, deliveries,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN entries IS NULL THEN 'malformed'
            WHEN len(entries) = 0 THEN 'empty' WHEN n IS NULL THEN 'bad_entry' ELSE 'ok' END AS outcome,
        coalesce(n, 0) AS n_points, coalesce(n - n_values, 0) AS n_null, first_ts, last_ts
    FROM {_RESPONSES} LEFT JOIN (
        SELECT response_id, count(*) AS n, count(value) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
        FROM ({INDICATOR_POINTS}) GROUP BY 1) USING (response_id)"""

_FETCHED_PRICES = f"(SELECT geo_id, ts, value AS price FROM ({DEDUPED_POINTS}) WHERE indicator_id = '600')"
_FETCHED_DEMAND = f"(SELECT geo_id, ts, value AS demand_value FROM ({DEDUPED_POINTS}) WHERE indicator_id = '1293')"

LOADED_PRICES = f"SELECT * FROM {resample_hourly_prices(_FETCHED_PRICES)}"
LOADED_DEMAND = f"SELECT * FROM {_FETCHED_DEMAND}"

_WEATHER_STEPS = f"""(SELECT response_id, CAST(i AS INT) AS pos, geo_id,
        date_trunc('hour', to_timestamp(start_s + i * step_s)) AS ts, {WEATHER_COLUMNS_SQL}
    FROM (SELECT response_id, geo_id, start_s, step_s, unnest(range(len(rain))) AS i,
            {", ".join(f"unnest({array}) AS {measure}" for array, measure in MEASURE_OF_ARRAY.items())}
        FROM (SELECT DISTINCT * FROM weather_responses
            WHERE step_s > 0 AND len(rain) > 0
                AND {format_each("len({}) = ceil((end_s - start_s) / nullif(step_s, 0))", MEASURE_OF_ARRAY, " AND ")})))"""

WEATHER_POINTS = (
    f"SELECT * FROM {nan_to_null(_WEATHER_STEPS, MEASURE_OF_ARRAY.values())}"
)

_RESPONSE_RANGES = f"""(SELECT response_id, geo_id, min(ts) AS first_ts, max(ts) AS last_ts FROM ({WEATHER_POINTS})
    GROUP BY 1, 2 HAVING count(coalesce({WEATHER_COLUMNS_SQL})) > 0)"""
_COVERING_RESPONSES = f"SELECT 1 FROM {_RESPONSE_RANGES} s WHERE s.geo_id = r.geo_id AND r.ts BETWEEN s.first_ts AND s.last_ts"

LATEST_WEATHER_POINTS = f"""SELECT * FROM ({WEATHER_POINTS}) r
    WHERE coalesce({WEATHER_COLUMNS_SQL}) IS NOT NULL AND NOT EXISTS ({_COVERING_RESPONSES} AND s.response_id > r.response_id)"""

REVISED_WEATHER = f"""SELECT geo_id, ts, {WEATHER_COLUMNS_SQL}, response_id FROM ({LATEST_WEATHER_POINTS})
    UNION ALL SELECT geo_id, ts, {WEATHER_COLUMNS_SQL}, NULL FROM {WEATHER} r WHERE NOT EXISTS ({_COVERING_RESPONSES})"""

BACKFILLED_MARKET = f"SELECT * FROM {join_market_tables(f'({LATEST_WEATHER_POINTS})', f'({LOADED_PRICES})', _FETCHED_DEMAND)}"


def _incremental_load_query(stored: str, fetched: str, measure: str) -> str:
    def select_recent_hours(relation: str) -> str:
        return f"(SELECT * REPLACE ({HOUR} AS ts) FROM {relation} WHERE {HOUR} BETWEEN {HISTORY_START} AND {AS_OF})"

    return f"""WITH kept AS {deduplicate_by_timestamp(select_recent_hours(stored))}
        SELECT geo_id, ts, {measure}, false AS is_new FROM kept
        UNION ALL SELECT geo_id, ts, avg({measure}), true FROM {select_recent_hours(fetched)} f
        WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.geo_id = f.geo_id AND kept.ts >= f.ts) GROUP BY 1, 2"""


INCREMENTAL_PRICES = _incremental_load_query(PRICES, _FETCHED_PRICES, "price")
INCREMENTAL_DEMAND = _incremental_load_query(DEMAND, _FETCHED_DEMAND, "demand_value")

MERGED_DEMAND = f"""SELECT geo_id, ts, demand_value, false AS is_new FROM {DEDUPED_DEMAND}
    UNION ALL SELECT *, true FROM {_FETCHED_DEMAND} ANTI JOIN energy_demand USING (geo_id, ts)"""

MONTHLY_WINDOWS = """SELECT request_id, min(day) AS window_start, max(day) AS window_end, geo_id, indicator_id
    FROM (SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
        FROM load_requests WHERE start_date <= end_date)
    GROUP BY request_id, geo_id, indicator_id, year(day), month(day)"""

PENDING_RANGES = f"""WITH stored AS (
        SELECT '600' AS indicator_id, geo_id, {HOUR} AS hour FROM energy_prices
        UNION SELECT '1293', geo_id, {HOUR} FROM energy_demand),
    targets AS (
        SELECT *, {from_local_time("start_date")} AS first_hour, {from_local_time("end_date + INTERVAL 23 HOUR")} AS fetch_to
        FROM load_requests WHERE start_date <= end_date)
    SELECT request_id, geo_id, mark, coalesce(mark + INTERVAL 1 HOUR, first_hour) AS fetch_from, fetch_to,
        CAST((epoch(fetch_to) - epoch(fetch_from)) / 3600 + 1 AS BIGINT) AS pending_hours
    FROM (SELECT request_id, t.geo_id, first_hour, fetch_to, max(hour) AS mark FROM targets t
        LEFT JOIN stored s
            ON s.geo_id = t.geo_id AND s.indicator_id = t.indicator_id AND hour BETWEEN first_hour AND fetch_to
        GROUP BY ALL)
    WHERE fetch_from <= fetch_to"""
