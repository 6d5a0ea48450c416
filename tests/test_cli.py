import pytest

from tests.helpers import (
    assert_same_rows,
    hour,
    append_input_file,
    run_sql,
    read_output_table,
)
from wattloom import cli
from wattloom.plans import monitoring_sql
from wattloom.sources import schemas


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)


def test_job_runs_as_of_local_date_and_writes_result(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        ["stale_models", odd_dir, "--as-of", "2024-12-30", "--result", result_path]
    )
    assert_same_rows(
        spark.read.parquet(result_path), run_sql(monitoring_sql.MODEL_AGES, odd_dir)
    )


def test_streaming_job_respects_files_per_batch_and_prints_result(
    spark, tmp_path, capsys
):
    for row_id in range(2):
        append_input_file(
            tmp_path, schemas.PRICES, [(row_id, 1, hour(row_id), 41.5 + row_id)]
        )
    cli.main(
        [
            "stream_daily_candles",
            str(tmp_path),
            "--out-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert "|41.5|42.5|" in capsys.readouterr().out
    assert (
        read_output_table(spark, tmp_path, "daily_candles_prices")
        .select("batch_number")
        .distinct()
        .count()
        == 2
    )


def test_model_options_are_parsed_into_settings(monkeypatch, spark):
    def train(spark, data_dir, settings=None):
        """Stub training job that records the settings it receives."""
        received_settings.append(settings)
        return spark.range(0)

    received_settings = []
    monkeypatch.setattr(cli, "JOBS", (train,))
    cli.main(
        ["train", "somewhere", "--trees", "40", "--depth", "3", "--inner-folds", "2"]
    )
    regressor = received_settings[0].regressor()
    assert (
        regressor.getMaxIter(),
        regressor.getMaxDepth(),
        received_settings[0].inner_folds,
    ) == (40, 3, 2)
