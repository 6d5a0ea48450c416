"""Names and declared schemas of the tables that several jobs share."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from wattloom.market import WEATHER_MEASURES


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and write settings.

    If `schema` is omitted, it is inferred from the written DataFrame. `divided_by` is the time column used to
    partition the table by local month. `revised_by` lists the upsert keys: a write supersedes all earlier rows
    with the same key. A `numbered` table tracks its maximum `row_id`.
    """

    name: str
    schema: str | None = None
    divided_by: str | None = None
    revised_by: tuple[str, ...] = ()
    numbered: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def double_columns_ddl(columns: tuple[str, ...]) -> str:
    """Return a DDL fragment that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


def _series_spec(name: str, measures_ddl: str) -> TableSpec:
    return TableSpec(
        name,
        f"row_id bigint, geo_id bigint, ts timestamp, {measures_ddl}",
        "ts",
        numbered=True,
    )


PRICES = _series_spec("energy_prices", "price double")
DEMAND = _series_spec("energy_demand", "demand_value double")
WEATHER = _series_spec("weather_data", double_columns_ddl(WEATHER_MEASURES))

INDICATOR_RESPONSES = TableSpec(
    "indicator_responses",
    "response_id bigint, fetched_at timestamp, indicator_id string, start_date date, end_date date, "
    "http_status int, body string",
)
WEATHER_RESPONSES = TableSpec(
    "weather_responses",
    "response_id bigint, fetched_at timestamp, geo_id bigint, latitude double, longitude double, "
    "start_s bigint, end_s bigint, step_s bigint, temperature_2m array<double>, wind_speed_100m array<double>, "
    "shortwave_radiation array<double>, cloud_cover_low array<double>, rain array<double>",
)
TEXT_SERIES = TableSpec(
    "text_series",
    "row_id bigint, source_table string, geo_id bigint, ts_text string, reading double",
)
LOAD_REQUESTS = TableSpec(
    "load_requests",
    "request_id bigint, geo_id bigint, indicator_id string, start_date date, end_date date",
)
MODEL_REGISTRY = TableSpec(
    "model_registry", "geo_id bigint, model_path string, trained_at timestamp"
)
FORECAST_LOG = TableSpec(
    "forecast_log",
    "geo_id bigint, execution_timestamp timestamp, forecast_timestamp timestamp, predicted_price double, "
    "origin_ts timestamp, h int",
)
HOLIDAYS = TableSpec(
    "holiday_calendar", "country string, holiday_date date, holiday_name string"
)

# Output tables add lineage columns: the source response for weather rows, and the writing job for the forecast log.
REVISED_WEATHER = _series_spec(
    WEATHER.name, f"{double_columns_ddl(WEATHER_MEASURES)}, response_id bigint"
)
FORECAST_LOG_WITH_WRITER = TableSpec(
    FORECAST_LOG.name, f"{FORECAST_LOG.schema}, logged_by string", "execution_timestamp"
)

REJECTED_INDICATOR_RESPONSES = TableSpec(
    "rejected_indicator_responses", f"{INDICATOR_RESPONSES.schema}, outcome string"
)
REJECTED_WEATHER_RESPONSES = TableSpec(
    "rejected_weather_responses", f"{WEATHER_RESPONSES.schema}, reason string"
)
