"""Readers for the input tables.

Each input table is a Parquet file or directory named `<table>.parquet` in the data directory. A warehouse
table with the same name in that directory takes precedence, so one job's output can be the next job's input.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from wattloom.errors import NotStreamableError
from wattloom.sources.holidays import spanish_holidays
from wattloom.sources.schemas import DEMAND, HOLIDAYS, PRICES, WEATHER, TableSpec
from wattloom.sources.storage import Storage
from wattloom.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

MARKET_TABLES = (WEATHER, PRICES, DEMAND)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, because Spark aggregates skip nulls but propagate NaN."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def read_raw(
    spark: SparkSession, data_dir: str, spec: TableSpec, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. With `missing_ok`, a missing table is empty; other errors are raised."""
    warehouse_table = Warehouse(spark, data_dir).table(spec)
    if warehouse_table.exists() or (
        missing_ok and not _input_exists(spark, data_dir, spec)
    ):
        return warehouse_table.read()
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def read_input(
    spark: SparkSession, data_dir: str, spec: TableSpec, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table and normalize NaN to null, as the operators expect."""
    return nan_to_null(read_raw(spark, data_dir, spec, missing_ok=missing_ok))


def read_market_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the weather, price and demand tables, in the market DataFrame's join order."""
    return [read_input(spark, data_dir, spec) for spec in MARKET_TABLES]


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday calendar from `data_dir`, falling back to the built-in calendar if it is missing."""
    if _input_exists(spark, data_dir, HOLIDAYS):
        return read_raw(spark, data_dir, HOLIDAYS)
    log.warning("%s has no %s; using the built-in holidays.", data_dir, HOLIDAYS.name)
    return spanish_holidays(spark)


def get_or_seed_table(warehouse: Warehouse, data_dir: str, spec: TableSpec) -> Table:
    """Return the warehouse table for `spec`, seeding it on first use with an exact copy of the input, if any."""
    return warehouse.adopt(
        spec, read_raw(warehouse.spark, data_dir, spec, missing_ok=True)
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    if Warehouse(spark, data_dir).table(spec).exists():
        raise NotStreamableError(
            f"Jobs have written {spec.name} in {data_dir}, and a stream would miss their rows. "
            f"Stream from a folder that holds only the files landing in {spec.name}.parquet."
        )
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, and only a glob also matches a single-file table.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return nan_to_null(reader.parquet(f"{escaped_dir}/{{{spec.name}.parquet}}"))


def _input_exists(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    return Storage(spark, str(data_dir)).exists(f"{spec.name}.parquet")
