"""A small synthetic market dataset with every kind of data quality issue the jobs must handle."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np

from tests.helpers import hour, append_input_file, parse_local_time
from wattloom.market import ZONE
from wattloom.sources import schemas

NAN = math.nan
AS_OF = parse_local_time("2024-12-30 00:00")
HOT = 1
SPRING = 2
AUTUMN = 3
REFORM = 4
CONSTANT = 5
BLANK = 6
SINGLE = 7
OPEN = 2**40

# Each area's first hour and number of hours.
SPANS = {
    HOT: (parse_local_time("2024-11-25 05:00"), 820),
    SPRING: (parse_local_time("2024-03-28 00:00"), 130),
    AUTUMN: (parse_local_time("2024-10-25 13:00"), 110),
    REFORM: (parse_local_time("2021-05-30 00:00"), 96),
    CONSTANT: (parse_local_time("2023-12-30 20:00"), 64),
    BLANK: (parse_local_time("2022-06-13 22:00"), 30),
    SINGLE: (parse_local_time("2021-01-03 12:00"), 1),
    OPEN: (parse_local_time("2024-12-22 00:00"), 210),
}

# Deliberately malformed timestamps, followed by valid ones in less common formats.
EDGE_CASE_TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "  ",
        "now",
        "10:00:00",
        "2024-05-07 1",
        "2024-02-30",
        "2024-13-01 00:00:00",
        "2024-03-01 24:00",
    ),
    *(
        "2024-03-01 10:61",
        "2024-03-01 10:00:60",
        "2024-03-01Z",
        "2024-03-01 10:00:00.1234567",
        "2024-3-1",
        "12345678",
    ),
    *(
        "２０２４-０１-０５ 10:00:00",
        "2024-03-01 10:00\n",
        "\t2024-03-01",
        "2024-03-01 10:00+01",
        "#" * 500,
    ),
    *(
        "2024-02-29",
        "2024-03-10 02:30",
        "2024-03-01T10:00Z",
        "2024-03-01 10:00-03:30",
        " 1709283600 ",
        "999999999",
    ),
    *("2024-10-27 02:00:00+02:00", "2024-10-27 02:00:00+01:00"),
    *("2024-11-03T01:30:00.25", "2024-03-01 10:00:00.000001Z"),
]


def compute_synthetic_price(area: int, ts: datetime) -> float:
    """Return a price that follows a daily sine wave around an area-specific baseline."""
    return (
        40
        + 9 * (area % 5)
        + 25 * math.sin(2 * math.pi * ts.astimezone(ZoneInfo(ZONE)).hour / 24)
    )


def make_indicator_entry(area, ts, value) -> dict:
    ts_text = (
        ts.astimezone(ZoneInfo(ZONE)).isoformat(timespec="milliseconds")
        if isinstance(ts, datetime)
        else ts
    )
    return {"value": value, "datetime": ts_text, "geo_id": area}


def make_response_body(entries) -> str:
    return json.dumps({"indicator": {"name": "Señal", "values": entries}}, indent=1)


def make_indicator_response(
    response_id: int, indicator: str, body: str | None, status: int | None = 200
) -> tuple:
    return (
        response_id,
        AS_OF,
        indicator,
        date(2024, 12, 1),
        date(2024, 12, 31),
        status,
        body,
    )


def make_weather_response(
    response_id: int, area: int, start: datetime, values: list, step: int | None = 3600
) -> tuple:
    start_epoch = int(start.timestamp())
    return (
        response_id,
        AS_OF,
        area,
        37.0,
        -3.0,
        start_epoch,
        start_epoch + len(values) * (step or 3600),
        step,
        *[values] * 5,
    )


def write(data_dir: Path) -> None:
    rng = np.random.default_rng(7)
    prices, weather, demand = _generate_series(rng)
    for spec, rows in (
        (schemas.PRICES, prices),
        (schemas.WEATHER, weather),
        (schemas.DEMAND, demand),
    ):
        # Simulate late-arriving data: most rows are stored in time order and a few much later.
        delays = rng.exponential(200, len(rows)) * (rng.random(len(rows)) < 0.05)
        rows_with_ids = [
            (row_id, *rows[i])
            for row_id, i in enumerate(
                np.argsort(np.arange(len(rows)) + delays), 10**10
            )
        ]
        append_input_file(data_dir, spec, rows_with_ids[::2])
        append_input_file(data_dir, spec, rows_with_ids[1::2])
    append_input_file(
        data_dir, schemas.INDICATOR_RESPONSES, _make_indicator_responses()
    )
    append_input_file(data_dir, schemas.WEATHER_RESPONSES, _make_weather_responses())
    append_input_file(data_dir, schemas.TEXT_SERIES, _make_text_series())
    append_input_file(data_dir, schemas.LOAD_REQUESTS, _make_load_requests())
    append_input_file(data_dir, schemas.MODEL_REGISTRY, _make_model_registry())
    append_input_file(data_dir, schemas.FORECAST_LOG, _make_forecast_log(rng))
    holidays = [
        (2024, 1, 1),
        (2024, 3, 29),
        (2024, 12, 6),
        (2024, 12, 25),
        (2022, 6, 14),
        (2024, 12, 30),
    ]
    calendar = [("ES", date(*day), f"Día n.º {i}") for i, day in enumerate(holidays)]
    append_input_file(
        data_dir,
        schemas.HOLIDAYS,
        [
            *calendar,
            ("es", date(2024, 12, 3), "Other"),
            ("XA", date(2024, 12, 25), "Other"),
        ],
    )


def _generate_series(rng: np.random.Generator) -> tuple[list, list, list]:
    prices, weather, demand = [], [], []

    def inject_missing(value: float, rate: float = 0.03) -> float | None:
        return [None, NAN][rng.integers(2)] if rng.random() < rate else round(value, 2)

    for area, (start, hours) in SPANS.items():
        for i in range(hours):
            ts = hour(i, start)
            price = {CONSTANT: 0.1, BLANK: None}.get(
                area, round(compute_synthetic_price(area, ts) + rng.normal(0, 2), 2)
            )
            if area == HOT and (i in (0, 40) or 100 <= i < 104):
                price = NAN if i % 2 else None
            if i % 97 != 50:
                prices.append((area, ts, 900.0 if (area, i) == (HOT, 300) else price))
            if i % 41 == 7:
                prices += [
                    (area, ts, price),
                    (area, ts, None if area == BLANK else -5.0),
                ]
            radiation = 0.0 if area == CONSTANT else max(0.0, 600 * math.sin(i / 4))
            measures = [
                inject_missing(value)
                for value in (
                    rng.normal(12),
                    rng.gamma(4),
                    radiation,
                    50.0,
                    rng.random(),
                )
            ]
            if i % 89 != 60:
                weather.append(
                    (
                        area,
                        ts,
                        *([None, NAN, None, NAN, None] if i % 71 == 20 else measures),
                    )
                )
            if i % 82 == 7:
                weather += [
                    (area, ts, *measures),
                    (area, ts, 1.0, 2.0, radiation, 4.0, 5.0),
                ]
            if not 60 <= i % 400 < 135:
                minutes = [0] if i % 13 == 5 else [0, 20.005, 40]
                demand += [
                    (
                        area,
                        ts + timedelta(minutes=m),
                        inject_missing(rng.normal(3000, 200)),
                    )
                    for m in minutes
                ]
    start = SPANS[HOT][0]
    prices += [
        (HOT, hour(50.25, start), 3.0),
        (8, hour(0.5), 1.0),
        (8, hour(2), 2.0),
        (8, hour(3.5), 3.0),
    ]
    demand += [(HOT, hour(200, start), 10.0 + i % 3) for i in range(1200)]
    demand += [
        (HOT, None, 1.0),
        (HOT, None, 1.0),
        (9, None, NAN),
        (10, AS_OF + timedelta(minutes=30), 5.0),
    ]
    return prices, weather, demand


def _make_indicator_responses() -> list[tuple]:
    hours = [hour(i, AS_OF) for i in range(-40, 26)]
    quarter_hours = [
        hour(i / 4, parse_local_time("2024-10-27 00:00"))
        for i in range(24)
        if not 12 <= i < 16
    ]
    valid_entry = make_indicator_entry(HOT, AS_OF, 1.5)
    # Deliberately invalid response bodies.
    invalid_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"indicator": {}}',
        '{"indicator": {"values": {}}}',
        make_response_body([]),
    ]
    invalid_bodies += [
        make_response_body([valid_entry])[:-4],
        make_response_body([valid_entry]) + "x",
        make_response_body([valid_entry, 5]),
        make_response_body([valid_entry, None]),
        make_response_body([{"value": 1}]),
    ]
    invalid_fields = [
        {"value": "1.5"},
        {"value": True},
        {"geo_id": "1"},
        {"geo_id": 1.5},
        {"geo_id": None},
        {"datetime": 5},
    ]
    invalid_fields += [
        {"datetime": "2024-02-30T00:00:00Z"},
        {"datetime": "10:00:00"},
        {"value": "NaN"},
    ]
    invalid_bodies += [
        make_response_body([valid_entry, valid_entry | field])
        for field in invalid_fields
    ]
    readings = [
        make_indicator_entry(area, hour(m / 60, ts), 2900.0 + m)
        for area in (HOT, 11)
        for ts in hours
        for m in (0, 30)
    ]
    readings += [
        make_indicator_entry(11, "2024-12-29T10:00:00", 1),
        make_indicator_entry(11, "2024-12-29T10:00:00.5Z", None),
    ]
    entry_without_value = {"geo_id": HOT, "datetime": hours[30].isoformat()}
    price_response = make_indicator_response(
        5,
        "600",
        make_response_body(
            [
                make_indicator_entry(a, ts, compute_synthetic_price(a, ts))
                for a in (HOT, OPEN)
                for ts in hours
            ]
        ),
    )
    return [
        make_indicator_response(
            1, "600", make_response_body([valid_entry]), status=500
        ),
        make_indicator_response(
            2, "600", make_response_body([valid_entry]), status=None
        ),
        make_indicator_response(
            3,
            "600",
            make_response_body(
                [entry_without_value, make_indicator_entry(HOT, hours[30], 9)]
            ),
        ),
        make_indicator_response(
            4,
            "600",
            make_response_body(
                [
                    make_indicator_entry(AUTUMN, ts, i)
                    for i, ts in enumerate(reversed(quarter_hours))
                ]
            ),
        ),
        *[price_response] * 3,
        make_indicator_response(6, "1293", make_response_body(readings)),
        make_indicator_response(
            7,
            "1293",
            make_response_body(
                [make_indicator_entry(AUTUMN, ts, 7e2) for ts in quarter_hours]
            ),
        ),
        make_indicator_response(8, "600 ", make_response_body([valid_entry])),
        *(
            make_indicator_response(20 + i, ["600", "1293"][i % 2], body)
            for i, body in enumerate(invalid_bodies)
        ),
        make_indicator_response(20, "600", invalid_bodies[0]),
    ]


def _make_weather_responses() -> list[tuple]:
    start = hour(-60, AS_OF)
    autumn_start = parse_local_time("2024-10-26 22:00")
    forecast_response = make_weather_response(
        2, HOT, start, [float(i % 20) for i in range(100)]
    )
    truncated_response = (
        *make_weather_response(10, HOT, start, [1.0, 2.0])[:-1],
        [1.0],
    )
    return [
        make_weather_response(1, HOT, hour(-5, start), [1.0] * 10),
        *[forecast_response] * 2,
        make_weather_response(3, HOT, hour(10, start), [NAN, 3.0, None, 3.5, None]),
        make_weather_response(4, HOT, hour(20, start), [None, NAN]),
        make_weather_response(5, HOT, hour(30, start), [5.0, 5.5, 6.0], step=3 * 3600),
        make_weather_response(
            6,
            AUTUMN,
            hour(0.25, autumn_start),
            [float(i) for i in range(15)],
            step=1800,
        ),
        make_weather_response(7, HOT, start, [1.0], step=0),
        make_weather_response(8, HOT, start, [1.0], step=None),
        make_weather_response(9, HOT, start, []),
        *[truncated_response] * 2,
        (11, *truncated_response[1:-1], None),
    ]


def _make_text_series() -> list[tuple]:
    rows = [
        (i, "energy_prices", 1 + i % 2, ts_text, NAN if i % 3 else 1.0)
        for i, ts_text in enumerate(EDGE_CASE_TIMESTAMP_STRINGS)
    ]
    return [
        *rows,
        (100, "energy_demand", 1, "2024-03-01 10:00:00+01:00", None),
        (101, "Energy_Demand", 1, "2024-03-01 10:00-33:30", 1.0),
    ]


def _make_load_requests() -> list[tuple]:
    requests = [
        (HOT, "600", date(2024, 1, 15), date(2024, 3, 10)),
        (HOT, "600", date(2024, 12, 1), date(2024, 12, 5)),
        *[(HOT, "600", date(2024, 12, 20), date(2025, 1, 31))] * 2,
        (HOT, "1293", date(2024, 11, 28), date(2024, 11, 29)),
        (HOT, "1293", date(2024, 11, 26), date(2024, 11, 29)),
        (HOT, "7", date(2024, 12, 1), date(2024, 12, 1)),
        (99, "600", date(2024, 10, 27), date(2024, 10, 27)),
        (SPRING, "600", date(2020, 1, 31), date(2024, 4, 30)),
        (HOT, "600", None, date(2024, 1, 1)),
        (HOT, "600", date(2024, 1, 20), date(2024, 1, 10)),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_model_registry() -> list[tuple]:
    week_ago = AS_OF - timedelta(days=7)
    runs = [
        (HOT, week_ago),
        (HOT, week_ago),
        (HOT, None),
        (OPEN, week_ago - timedelta(microseconds=1)),
    ]
    runs += [(OPEN, hour(1, AS_OF)), (SPRING, None), (AUTUMN, AS_OF), (99, AS_OF)]
    return [(area, f"models/{area}", trained_at) for area, trained_at in runs]


def _make_forecast_log(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for area, day, delay_hours, horizon in [
        (HOT, "2024-11-29", 1, 24),
        (HOT, "2024-11-30", 1, 24),
        (HOT, "2024-11-30", 5, 10),
        (HOT, "2024-12-01", 1, 24),
        (HOT, "2024-12-29", 1, 24),
        (AUTUMN, "2024-10-27", 1, 24),
        (CONSTANT, "2023-12-31", 1, 24),
    ]:
        origin = parse_local_time(day)
        for h in range(1, horizon + 1):
            prediction = {3: None, 8: NAN}.get(
                h - delay_hours, round(rng.normal(50, 9), 2)
            )
            rows.append(
                (
                    area,
                    hour(delay_hours, origin),
                    hour(h, origin),
                    prediction,
                    origin,
                    h,
                )
            )
    return [*rows, *rows[:12], (*rows[0][:3], -1.0, *rows[0][4:])]
