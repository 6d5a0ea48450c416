"""Helpers for building small test inputs and comparing results."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattloom.market import ZONE
from wattloom.sources.schemas import TableSpec
from wattloom.sources.tables import Warehouse

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def parse_local_time(text: str) -> datetime:
    """Parse an ISO timestamp in the market time zone and convert it to UTC."""
    return (
        datetime.fromisoformat(text)
        .replace(tzinfo=ZoneInfo(ZONE))
        .astimezone(timezone.utc)
    )


def hour(
    offset: float, start: datetime = parse_local_time("2024-01-08 00:00")
) -> datetime:
    return start + timedelta(hours=offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_file(data_dir: Path, spec: TableSpec, rows) -> None:
    """Append rows or an Arrow table to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec.schema, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_output_table(spark, out_dir: Path, name: str) -> DataFrame:
    """Read a job's output table from the warehouse."""
    return Warehouse(spark, out_dir).read(name)


def cast_timestamps_to_utc(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    tz_aware = [
        pa.types.is_timestamp(field.type) and field.type.tz for field in table.schema
    ]
    fields = [
        (f.name, ARROW_TYPES["timestamp"] if tz else f.type)
        for f, tz in zip(table.schema, tz_aware)
    ]
    return table.cast(pa.schema(fields))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = cast_timestamps_to_utc(df.select(*columns) if columns else df)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def to_pandas(df: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    return (
        cast_timestamps_to_utc(df)
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return cast_timestamps_to_utc(pa.table(connection.sql(query)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows (in any order), within float tolerance. NaN is distinct from null."""
    actual, expected = cast_timestamps_to_utc(actual), cast_timestamps_to_utc(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [col for col in actual.column_names if col not in float_cols]

    def sort_rows(table: pa.Table) -> pa.Table:
        keys = pa.table(
            {col: table[col] for col in exact_cols}
            | {col: pc.round(table[col], 5) for col in float_cols}
        )
        return table.take(
            pc.sort_indices(keys, [(col, "ascending") for col in keys.column_names])
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    for col in exact_cols:
        assert actual[col].equals(expected[col]), f"{col} differs"
    for col in float_cols:
        assert (
            actual[col].is_null().equals(expected[col].is_null())
        ), f"{col} is null in other rows"
        np.testing.assert_allclose(
            actual[col].to_numpy(), expected[col].to_numpy(), 1e-9, 1e-7, err_msg=col
        )


def get_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Return (records written, uncompressed bytes) for each shuffle. `df` must already have been collected."""
    metrics = {}
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        elif plan.nodeName() == "Exchange":
            metrics[plan.id()] = tuple(
                plan.longMetric(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            )
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return list(metrics.values())
