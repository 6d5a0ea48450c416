"""Subqueries shared by the jobs' DuckDB reference queries."""

from collections.abc import Iterable, Mapping

from wattloom.market import WEATHER_MEASURES


def from_local_time(local_time: str) -> str:
    return f"timezone('Europe/Madrid', CAST({local_time} AS TIMESTAMP))"


def to_local_time(ts: str = "ts") -> str:
    return f"timezone('Europe/Madrid', {ts})"


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    return separator.join(template.format(item) for item in items)


def nan_to_null(table: str, measures: Iterable[str]) -> str:
    return f"(SELECT * REPLACE ({format_each('if(isnan({0}), NULL, {0}) AS {0}', measures)}) FROM {table})"


def deduplicate_by_timestamp(relation: str) -> str:
    return f"""(SELECT * FROM {relation} WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY geo_id, ts ORDER BY row_id) = 1)"""


def with_calendar(relation: str) -> str:
    """Add date fields, period flags, holidays and the tariff period."""

    def build_period_flag(start: str, end: str) -> str:
        return f"CAST(clock BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}' AS INT)"

    return f"""(SELECT *,
            CASE
                WHEN local_date < DATE '2021-06-01' THEN if(
                    if(month BETWEEN 4 AND 9, hour BETWEEN 13 AND 22, hour BETWEEN 12 AND 21), 'Old_Punta', 'Old_Valle')
                WHEN is_weekend = 1 OR is_national_holiday = 1 OR hour < 8 THEN 'P3_Valle'
                WHEN hour IN (8, 9, 14, 15, 16, 17, 22, 23) THEN 'P2_Llano'
                ELSE 'P1_Punta'
            END AS tariff_period
        FROM (SELECT r.* EXCLUDE (clock), CAST(clock AS DATE) AS local_date,
                CAST(year(clock) AS INT) AS year, CAST(month(clock) AS INT) AS month,
                CAST(isodow(clock) - 1 AS INT) AS dow, CAST(week(clock) AS INT) AS woy,
                CAST(day(clock) AS INT) AS day, CAST(hour(clock) AS INT) AS hour,
                CAST(isodow(clock) > 5 AS INT) AS is_weekend,
                {build_period_flag("2020-03-14", "2021-05-09")} AS is_covid,
                {build_period_flag("2020-03-14", "2020-06-21")} AS is_covid_lockdown,
                {build_period_flag("2021-09-01", "2023-04-01")} AS market_crisis_2022,
                {build_period_flag("2022-02-24", "2022-06-14")} AS war_shock,
                {build_period_flag("2022-06-15", "2023-12-31")} AS iberian_exception,
                CAST(holiday_date IS NOT NULL AS INT) AS is_national_holiday,
                coalesce(c.holiday_name, 'Not Holiday') AS holiday_name
            FROM (SELECT *, {to_local_time()} AS clock FROM {relation}) r
            LEFT JOIN holiday_calendar c ON country = 'ES' AND holiday_date = CAST(clock AS DATE)))"""


def with_net_load(relation: str) -> str:
    return f"""(SELECT *, demand_hourly_mean / nullif(1 + renewable_potential_proxy, 0) AS net_load_proxy
        FROM (SELECT *, solar_radiation / nullif(max(solar_radiation) OVER area, 0)
                + wind_speed_100m / nullif(max(wind_speed_100m) OVER area, 0) AS renewable_potential_proxy
            FROM {relation} WINDOW area AS (PARTITION BY geo_id)))"""


def with_exponential_means(
    relation: str, value_col: str, spans: Mapping[str, int]
) -> str:
    """Add an EWMA column per span, expressed as a weighted sum of all values up to and including the current row.

    `forgotten` is the negative log of the cumulative decay. It is split into buckets (`era`) of width 300 so that
    `exp` cannot overflow; values more than one bucket back have a weight below 1e-130 and are ignored.
    """
    numbered_sql = (
        f"(SELECT *, row_number() OVER ({SERIES_WINDOW}) AS i FROM {relation})"
    )
    joins = []
    for name, span in spans.items():
        alpha = f"(2 / {span + 1})"
        joins.append(f"""ASOF LEFT JOIN (
            SELECT geo_id, ts, exp(300 * era - forgotten) * (
                sum(term) OVER (PARTITION BY geo_id, era ORDER BY ts) + exp(-300) * coalesce(sum(term) OVER (
                    PARTITION BY geo_id ORDER BY era RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)) AS {name}
            FROM (SELECT *, floor(forgotten / 300) AS era, (1 - kept) * {value_col} * exp(forgotten - 300 * era) AS term
                FROM (SELECT *, -sum(if(d IS NULL, 0, ln(kept))) OVER ({SERIES_WINDOW}) AS forgotten
                    FROM (SELECT *, greatest(d / (d + {alpha}), 1e-300) AS kept
                        FROM (SELECT *, pow(1 - {alpha}, i - lag(i) OVER ({SERIES_WINDOW})) AS d
                            FROM {numbered_sql} WHERE {value_col} IS NOT NULL))))
        ) USING (geo_id, ts)""")
    return f"(SELECT * FROM {relation} {' '.join(joins)})"


SERIES_WINDOW = "PARTITION BY geo_id ORDER BY ts"
HOUR = "date_trunc('hour', ts)"
AS_OF = from_local_time("'2024-12-30'")
HISTORY_START = from_local_time("'2024-12-14'")
WEATHER_COLUMNS_SQL = ", ".join(WEATHER_MEASURES)

PRICES = nan_to_null("energy_prices", ["price"])
DEMAND = nan_to_null("energy_demand", ["demand_value"])
WEATHER = nan_to_null("weather_data", WEATHER_MEASURES)
DEDUPED_PRICES = deduplicate_by_timestamp(PRICES)
DEDUPED_DEMAND = deduplicate_by_timestamp(DEMAND)
DEDUPED_WEATHER = deduplicate_by_timestamp(WEATHER)
NON_NULL_PRICES = f"(SELECT * FROM {DEDUPED_PRICES} WHERE price IS NOT NULL)"


def aggregate_hourly_demand(readings: str = DEMAND) -> str:
    return f"""(SELECT geo_id, {HOUR} AS ts, count(demand_value) AS n,
            min(demand_value) AS demand_hourly_min, max(demand_value) AS demand_hourly_max,
            avg(demand_value) AS demand_hourly_mean, stddev_samp(demand_value) AS demand_hourly_std
        FROM {readings} WHERE ts IS NOT NULL GROUP BY 1, 2)"""


def join_market_tables(weather: str, prices: str, demand: str = DEMAND) -> str:
    return f"""(SELECT geo_id, ts, {WEATHER_COLUMNS_SQL}, price, d.* EXCLUDE (geo_id, ts, n)
        FROM {weather} JOIN {prices} USING (geo_id, ts) LEFT JOIN {aggregate_hourly_demand(demand)} d USING (geo_id, ts))"""


def build_hourly_grid(relation: str, time_expr: str = HOUR) -> str:
    return f"""(SELECT geo_id, unnest(generate_series(min({time_expr}), max({time_expr}), INTERVAL 1 HOUR)) AS ts
        FROM {relation} GROUP BY geo_id)"""


def resample_hourly_prices(relation: str) -> str:
    return f"""(SELECT * FROM {build_hourly_grid(relation)}
        LEFT JOIN (SELECT geo_id, {HOUR} AS ts, avg(price) AS price FROM {relation} GROUP BY 1, 2) USING (geo_id, ts))"""


MARKET_FRAME = join_market_tables(WEATHER, PRICES)
MARKET_HOURS = join_market_tables(DEDUPED_WEATHER, DEDUPED_PRICES)
REPORT_ROWS = with_calendar(
    with_net_load(
        f"(SELECT DISTINCT * FROM {MARKET_FRAME} WHERE COLUMNS(*) IS NOT NULL)"
    )
)
