"""DuckDB SQL equivalents of the monitoring jobs."""

from wattloom.plans.common_sql import AS_OF, NON_NULL_PRICES, to_local_time, nan_to_null

_PREDICTIONS = "(SELECT DISTINCT * FROM forecast_log WHERE NOT isnan(predicted_price))"

SCORED_FORECASTS = f"""(SELECT f.*, price AS actual, predicted_price - price AS miss
    FROM {_PREDICTIONS} f JOIN {NON_NULL_PRICES} p ON p.geo_id = f.geo_id AND ts = forecast_timestamp)"""

MODEL_AGES = f"""SELECT geo_id, max(trained_at) FILTER (trained_at <= {AS_OF}) AS last_trained_at,
        (epoch_us({AS_OF}) - epoch_us(last_trained_at)) / 86400e6 AS age_days, coalesce(age_days > 7, true) AS is_stale
    FROM (SELECT DISTINCT geo_id FROM energy_prices) LEFT JOIN model_registry USING (geo_id) GROUP BY 1"""

MONTHLY_ERRORS = f"""SELECT geo_id, year, month, CAST(sum(n) AS BIGINT) AS n, CAST(count(*) AS INT) AS n_horizons,
        avg(rmse) AS rmse, avg(mae) AS mae
    FROM (SELECT geo_id, CAST(year({to_local_time("origin_ts")}) AS INT) AS year,
            CAST(month({to_local_time("origin_ts")}) AS INT) AS month, h,
            count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
        FROM {SCORED_FORECASTS} GROUP BY ALL)
    GROUP BY ALL"""

SKILL_BY_HORIZON = f"""SELECT h, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
        sqrt(avg(miss * miss)) AS rmse, sqrt(avg(pow(price - actual, 2))) AS naive_rmse,
        1 - rmse / nullif(naive_rmse, 0) AS skill
    FROM {SCORED_FORECASTS} f JOIN {NON_NULL_PRICES} p ON p.geo_id = f.geo_id AND ts = origin_ts GROUP BY h"""

LATEST_FORECASTS = f"""SELECT geo_id, forecast_timestamp, execution_timestamp, h, predicted_price FROM {_PREDICTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY geo_id, forecast_timestamp ORDER BY execution_timestamp DESC, h, predicted_price) = 1"""

LOG_AUDIT = f"""WITH runs AS (
        SELECT geo_id, CAST({to_local_time("origin_ts")} AS DATE) AS local_date, origin_ts, execution_timestamp,
            count(DISTINCT h) FILTER (h BETWEEN 1 AND 24 AND predicted_price IS NOT NULL) = 24 AS complete,
            count(*) - count(DISTINCT (h, forecast_timestamp, predicted_price)) AS surplus
        FROM {nan_to_null("forecast_log", ["predicted_price"])} GROUP BY 1, 2, 3, 4),
    dated AS (SELECT *, (SELECT max(trained_at) FROM model_registry m
        WHERE m.geo_id = r.geo_id AND trained_at <= execution_timestamp) AS trained FROM runs r),
    days AS (SELECT geo_id,
        CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE) AS local_date
        FROM runs GROUP BY 1)
    SELECT geo_id, local_date, count(origin_ts) AS n_runs, count(*) FILTER (complete) AS n_complete,
        count(origin_ts) FILTER (trained IS NULL OR trained < execution_timestamp - INTERVAL 168 HOUR) AS n_stale,
        CAST(coalesce(sum(surplus), 0) AS BIGINT) AS duplicate_rows, max(trained) AS model_trained_at
    FROM days LEFT JOIN dated USING (geo_id, local_date) GROUP BY 1, 2"""
