"""DuckDB SQL equivalents of the table maintenance jobs."""

from wattloom.plans.common_sql import (
    SERIES_WINDOW,
    DEMAND,
    HOUR,
    PRICES,
    WEATHER,
    WEATHER_COLUMNS_SQL,
    deduplicate_by_timestamp,
    from_local_time,
    to_local_time,
)

DEMAND_IN_RANGE = f"""SELECT * FROM {DEMAND}
    WHERE ts BETWEEN {from_local_time("'2024-03-25 10:00'")} AND {from_local_time("'2024-12-20 18:00'")}"""

ORDERED_DEMAND = f"""SELECT row_id, geo_id, row_number() OVER ({SERIES_WINDOW}, row_id) AS pos, ts, demand_value
    FROM {DEMAND} WHERE ts IS NOT NULL"""

FIRST_READINGS = f"""SELECT geo_id, ts, row_id, demand_value, n_rows
    FROM {deduplicate_by_timestamp(f"(SELECT *, count(*) OVER (PARTITION BY geo_id, ts) AS n_rows FROM {DEMAND})")}"""

NON_EMPTY_WEATHER = (
    f"SELECT * FROM {WEATHER} WHERE coalesce({WEATHER_COLUMNS_SQL}) IS NOT NULL"
)

_PARSED_ROWS = r"""(SELECT row_id, source_table, geo_id, if(isnan(reading), NULL, reading) AS reading,
        CASE WHEN regexp_full_match(stamp, '\d{9,10}') THEN to_timestamp(CAST(stamp AS BIGINT))
            WHEN part.day != '' THEN TRY_CAST(
                part.day || ' ' || coalesce(nullif(part.minute, ''), '00:00')
                || coalesce(nullif(part.second, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ)
        END AS ts
    FROM (SELECT *, trim(ts_text, ' ') AS stamp, regexp_extract(stamp,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-][01]\d:[0-5]\d)?)?$',
            ['day', 'minute', 'second', 'zone']) AS part
        FROM text_series))"""

PARSED_TIMES = f"SELECT * EXCLUDE (reading) FROM {_PARSED_ROWS}"

_STORED_READINGS = f"""(SELECT 'energy_prices' AS source_table, geo_id, ts, price AS reading FROM {PRICES}
    UNION ALL SELECT 'energy_demand', geo_id, ts, demand_value FROM {DEMAND})"""

IMPORTED_READINGS = f"""SELECT * FROM {_STORED_READINGS} UNION ALL
    (SELECT source_table, geo_id, ts, reading
    FROM {_PARSED_ROWS} ANTI JOIN {_STORED_READINGS} USING (source_table, geo_id, ts)
    WHERE ts IS NOT NULL AND source_table IN ('energy_prices', 'energy_demand')
    QUALIFY row_number() OVER (PARTITION BY source_table, geo_id, ts ORDER BY row_id) = 1)"""

TIMESTAMP_VALIDATION = f"""SELECT source_table, geo_id, count(*) AS n_rows, count(*) - count(ts) AS n_bad,
        min(row_id) FILTER (ts IS NULL) AS first_bad_row_id, count(*) = count(ts) AS passed
    FROM {_PARSED_ROWS} GROUP BY 1, 2"""

LOCAL_CLOCK = f"""SELECT row_id, {to_local_time()} AS local_ts, {HOUR} AS hour_ts,
        {from_local_time("CAST(local_ts AS DATE)")} AS day_start,
        strftime(local_ts, '%Y-%m-%d %H:%M:%S')
            || printf('+%02d:00', CAST((epoch(local_ts) - epoch(ts)) / 3600 AS INT)) AS stored_text,
        CAST(local_ts AS DATE) - 16 AS history_start, CAST(local_ts AS DATE) + 1 AS forecast_end,
        last_day(local_ts) AS month_end
    FROM energy_prices"""
