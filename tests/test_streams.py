"""Streaming jobs must produce the same table regardless of arrival order, batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import hour, append_input_file, collect_sorted_rows
from tests.odd_market import make_indicator_entry
from wattloom.sources import schemas
from wattloom.sources.storage import Storage
from wattloom.streaming import feeds, prices


def inject_write_failure(monkeypatch, table: str, after_commit: bool) -> None:
    """Make the job fail just before or just after a write to the table is committed."""
    original_publish = Storage.publish_text

    def failing_publish(storage, name, text):
        if not storage._folder.endswith(f"/{table}"):
            return original_publish(storage, name, text)
        if after_commit:
            original_publish(storage, name, text)
        raise OSError("stopped for the test")

    monkeypatch.setattr(Storage, "publish_text", failing_publish)


@pytest.mark.parametrize(
    "job", [prices.stream_daily_candles, prices.stream_forecast_errors]
)
def test_late_null_with_lower_row_id_retracts_result(spark, tmp_path, job):
    append_input_file(
        tmp_path, schemas.FORECAST_LOG, [(1, hour(0), hour(1), 7.0, hour(0), 1)]
    )
    append_input_file(tmp_path, schemas.PRICES, [(2, 1, hour(1), 5.0)])
    assert job(spark, tmp_path, tmp_path / "out").count() == 1
    append_input_file(tmp_path, schemas.PRICES, [(1, 1, hour(1), None)])
    assert job(spark, tmp_path, tmp_path / "out").count() == 0


def test_drops_readings_beyond_lateness_limit(spark, tmp_path):
    for row_id, offset in enumerate([100, 101, 0, 99]):
        append_input_file(tmp_path, schemas.DEMAND, [(row_id, 1, hour(offset), 1.0)])
        hourly_df = feeds.stream_demand_hourly(
            spark, tmp_path, tmp_path / "out", lateness="1 day"
        )
    assert collect_sorted_rows(hourly_df, "ts") == [
        (hour(99),),
        (hour(100),),
        (hour(101),),
    ]
