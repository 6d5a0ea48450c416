from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tests.helpers import frame, parse_local_time, collect_sorted_rows
from wattloom import scratch
from wattloom.errors import ConcurrentWriteError
from wattloom.session import run_concurrently
from wattloom.sources import schemas, tables
from wattloom.sources.schemas import TableSpec
from wattloom.sources.tables import Batch, Table, Warehouse

SPEC = TableSpec("readings", "ts timestamp, x int", "ts")
JANUARY = parse_local_time("2024-01-31 23:59")
FEBRUARY = parse_local_time("2024-02-01 00:00")
MARCH = parse_local_time("2024-03-05 12:00")


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SPEC.schema, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    return Warehouse(spark, tmp_path).adopt(
        SPEC, rows((JANUARY, 1), (FEBRUARY, 2), (None, 3))
    )


def values(df):
    return [x for (x,) in collect_sorted_rows(df, "x")]


def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, tmp_path, table):
    assert (
        collect_sorted_rows(
            Warehouse(spark, tmp_path / "elsewhere")
            .table(SPEC)
            .read_between(JANUARY, MARCH)
        )
        == []
    )
    next(Path(table.path).glob("*/*/*.parquet")).write_text("damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_range_read_prunes_partitions(table):
    result_df = table.read_between(FEBRUARY, MARCH)
    assert values(result_df) == [2]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "period=202402"
    }


def test_empty_writes_are_no_ops(table, rows):
    paths_before = set(Path(table.path).rglob("*"))
    assert not table.append(rows())
    assert not table.replace(rows())
    assert set(Path(table.path).rglob("*")) == paths_before


def test_replace_preserves_earlier_snapshots_and_lists_unused_folders(table, rows):
    snapshot_df = table.read()
    table.replace_periods({202402}, rows((FEBRUARY, 8)))
    assert [Path(folder).name for folder in table.unused_folders()] == ["period=202402"]
    table.replace(rows((MARCH, 9)))
    assert (values(snapshot_df), values(table.read())) == ([1, 2, 3], [9])
    assert len(table.unused_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).select(
        lit(FEBRUARY).alias("ts"), expr("IF(id < 3, 7, raise_error('boom')) AS x")
    )
    with pytest.raises(PySparkException, match="boom"):
        table.replace_periods({202402}, failing_df)
    assert values(table.read()) == [1, 2, 3]


def test_append_is_idempotent_per_batch(table, rows):
    written = [
        table.append(rows((MARCH, 4)), batch)
        for batch in (Batch("a"), Batch("a"), Batch("b"), Batch("a", 1))
    ]
    assert written == [True, False, True, True]
    assert values(table.read()) == [1, 2, 3, 4, 4, 4]


def test_revise_upserts_by_key_and_deletes_survive_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PERIOD", 2)
    warehouse = Warehouse(spark, tmp_path)
    later_ts = parse_local_time("2024-02-09 00:00")
    table = warehouse.table(TableSpec("revised", SPEC.schema, "ts", revised_by=("ts",)))
    table.revise(rows((JANUARY, 1), (FEBRUARY, 2), (later_ts, 3)))
    table.revise(rows((FEBRUARY, 4), (FEBRUARY, 5), (MARCH, 6)))
    assert values(table.read()) == [1, 3, 4, 5, 6]
    table.revise(rows((FEBRUARY, 7)))
    compacted_files = set(table.read({202402}).inputFiles())
    table.revise(rows(), scope=rows((JANUARY, 0), (later_ts, 0)))
    for x in (8, 9):
        table.revise(rows((FEBRUARY, x)), scope=rows((FEBRUARY, 0)))
    assert values(warehouse.read("revised")) == [6, 9]
    assert len(set(table.read({202402}).inputFiles()) - compacted_files) == 1
    assert compacted_files < set(table.read({202402}).inputFiles())


def test_last_row_id_does_not_scan_data_files(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(schemas.PRICES)
    for row_id in (40, 7):
        table.append(frame(spark, schemas.PRICES.schema, [(row_id, 1, MARCH, 1.0)]))
    for file in Path(table.path).glob("*/*/*.parquet"):
        file.write_text("damaged on purpose")
    assert table.last_row_id() == 40


def test_fragmented_partitions_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PERIOD", 2)
    for x in (4, 5):
        table.append(rows((FEBRUARY, x)), Batch("a", x))
    assert len({Path(file).parent for file in table.read({202402}).inputFiles()}) == 1
    assert values(table.read()) == [1, 2, 3, 4, 5]
    assert table.includes(Batch("a", 5))


def test_concurrent_write_fails_on_commit_conflict(spark, table, rows, monkeypatch):
    original_write_files = table._write_files

    def write_after_concurrent_append(*args):
        Table(spark, table.path, SPEC).append(rows((MARCH, 4)))
        return original_write_files(*args)

    monkeypatch.setattr(table, "_write_files", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((MARCH, 5)))
    assert values(table.read()) == [1, 2, 3, 4]


def test_publishing_empty_result_overwrites_previous_result(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path)
    assert values(warehouse.publish("report", rows((MARCH, 1)))) == [1]
    assert values(warehouse.publish("report", rows())) == []


def test_scratch_files_use_shared_storage_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    files_before = set(checkpoint_dir.rglob("part-*"))
    with scratch.temporary_steps():
        scoped_df, _ = run_concurrently(
            spark,
            lambda: scratch.materialize(outer_df),
            lambda: scratch.checkpoint(outer_df),
        )
        assert all(
            checkpoint_dir in Path(urlparse(file).path).parents
            for file in scoped_df.inputFiles()
        )
    assert set(checkpoint_dir.rglob("part-*")) == files_before
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
