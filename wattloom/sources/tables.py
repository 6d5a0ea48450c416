"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails partway. Instead, every write goes to a new
folder and then commits a versioned manifest that lists the active folders. Readers never see a partial
write, and a DataFrame read earlier remains a valid snapshot. Jobs never delete each other's files;
`unused_folders` lists what an operator may clean up. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    month,
    rank,
    unix_micros,
    year,
)
from pyspark.sql.types import DateType, StructType

from wattloom.errors import ConcurrentWriteError
from wattloom.functions.clock import HOUR_MICROS, local_date
from wattloom.market import ZONE
from wattloom.scratch import new_scratch_path
from wattloom.sources.schemas import TableSpec
from wattloom.sources.storage import Storage

UNDATED_PERIOD = 0
MAX_FOLDERS_PER_PERIOD = 16
REVISION_COLUMNS = "revision bigint, withdrawn boolean"


class Batch(NamedTuple):
    """An idempotency key that makes replaying a committed write after a restart a no-op."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class PartitionBounds:
    """The minimum and maximum area ID and timestamp (in microseconds) of a DataFrame, per period."""

    ranges: dict[int, tuple[int, int, int, int]]

    @classmethod
    def of(cls, df: DataFrame, margin_hours: int = 0) -> PartitionBounds:
        """Compute the bounds of rows with a non-null `ts`. The margin pads time ranges but never adds periods."""
        ts_micros = unix_micros("ts")
        margin_micros = margin_hours * HOUR_MICROS
        by_period = df.filter("ts IS NOT NULL").groupBy(_date_to_period(local_date()))
        bounds = by_period.agg(
            F.min("geo_id"),
            F.max("geo_id"),
            F.min(ts_micros) - margin_micros,
            F.max(ts_micros) + margin_micros,
        )
        return cls({period: tuple(limits) for period, *limits in bounds.collect()})

    def covers(self, time_column: str) -> Column:
        """Return a predicate for these bounds that Spark pushes down to the Parquet scan."""
        predicates = [
            f"geo_id >= {min_geo_id}L AND geo_id <= {max_geo_id}L AND "
            f"{time_column} >= timestamp_micros({min_ts}) AND {time_column} <= timestamp_micros({max_ts})"
            for min_geo_id, max_geo_id, min_ts, max_ts in self.ranges.values()
        ]
        return expr(" OR ".join(predicates) or "false")

    def covers_area(self) -> Column:
        geo_ids = [geo_id for limits in self.ranges.values() for geo_id in limits[:2]]
        return (
            col("geo_id").between(min(geo_ids), max(geo_ids)) if geo_ids else lit(False)
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    revised_by: Sequence[str] = ()
    last_row_id: int | None = None

    def includes(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.writer, -1) >= batch.number
        )


class Table:
    """A versioned table partitioned by period, the local month encoded as an integer such as 202403.

    Write methods return whether they changed the table.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        return self._current().number > 0

    def includes(self, batch: Batch) -> bool:
        return self._current().includes(batch)

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given periods. A missing table reads as empty; other errors are raised."""
        version = self._current()
        folders = [
            folder
            for folder in version.folders
            if periods is None or _parse_period(folder) in periods
        ]
        df = self._read_folders(version, folders)
        return (
            df.filter("withdrawn IS NULL").drop("revision", "withdrawn")
            if version.revised_by
            else df
        )

    def read_within(self, bounds: PartitionBounds) -> DataFrame:
        """Read the rows within `bounds`, so that a small batch avoids a full table scan."""
        return self.read(bounds.ranges).filter(bounds.covers(self.spec.divided_by))

    def read_between(self, first: datetime, last: datetime) -> DataFrame:
        """Read rows from `first` to `last` inclusive. Other partitions are pruned before file listing."""
        start, end = (
            int(ts.astimezone(ZoneInfo(ZONE)).strftime("%Y%m")) for ts in (first, last)
        )
        return self.read(range(start, end + 1)).filter(
            col(self.spec.divided_by).between(first, last)
        )

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct periods in `df`. There are at most twelve per year, regardless of row count."""
        return {row[0] for row in df.select(self._period(df)).distinct().collect()}

    def last_row_id(self) -> int:
        """Return an upper bound on `row_id`. A `numbered` table reads it from the manifest without a scan."""
        stored_max_id = self._current().last_row_id
        return _max_row_id(self.read()) if stored_max_id is None else stored_max_id

    def unused_folders(self) -> list[str]:
        """List the unreferenced paths from superseded and interrupted writes, and from any write in progress."""
        write_folders = [
            name for name in self._storage.names() if name.startswith("write-")
        ]
        active = set(self._current().folders)
        active_writes = {folder.partition("/")[0] for folder in active}
        unused = [name for name in write_folders if name not in active_writes]
        unused += [
            folder
            for name in active_writes
            for folder in self._period_folders(name)
            if folder not in active
        ]
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by period as a write would. Call this before expanding rows to shuffle less data."""
        return (
            df.withColumn("period", self._period(df))
            .hint("rebalance", "period")
            .drop("period")
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, *, gathered: bool = False
    ) -> bool:
        """Append rows; empty input is a no-op. Set `gathered` to skip the shuffle for rows derived from `gather`."""
        if not self._write(
            df, lambda folder: False, batch, even_if_empty=False, gathered=gathered
        ):
            return False
        self._merge_splinters()
        return True

    def revise(
        self,
        df: DataFrame,
        scope: DataFrame | None = None,
        batch: Batch | None = None,
        *,
        gathered: bool = False,
    ) -> bool:
        """Upsert `df` on the table's `revised_by` keys, writing only the changes.

        Keys in `scope` are replaced too, so those with no row in `df` are deleted.
        """
        changes = df.withColumn("withdrawn", lit(None).cast("boolean"))
        if scope is not None and self.exists():
            tombstones = scope.select(
                *self.spec.revised_by, lit(True).alias("withdrawn")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.append(
            changes.withColumn("revision", lit(self._current().number + 1)),
            batch,
            gathered=gathered,
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> bool:
        """Append only the rows whose keys are not already in the table, which makes the call idempotent."""
        if self.exists():
            df = df.join(
                self.read(self.periods_of(df)).select(*keys), list(keys), "left_anti"
            )
        return self.append(df)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, *, even_if_empty: bool = False
    ) -> bool:
        """Overwrite the table with `df`. By default, empty input leaves the table unchanged."""
        return self._write(df, lambda folder: True, batch, even_if_empty)

    def replace_periods(
        self, periods: Collection[int], df: DataFrame, batch: Batch | None = None
    ) -> bool:
        """Overwrite the given period partitions with `df`, preserving the others."""
        return bool(periods) and self._write(
            df, lambda folder: _parse_period(folder) in periods, batch, True
        )

    def merge(
        self, df: DataFrame, resolve_conflicts: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Rewrite the affected partitions, applying `resolve_conflicts` to the union of their rows and `df`."""
        periods = self.periods_of(df)
        return self.replace_periods(
            periods, resolve_conflicts(self.read(periods).unionByName(df))
        )

    def _read_folders(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, keeping only the latest revision per key if the table has upsert keys."""
        schema = self.spec.schema or version.schema
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        if version.revised_by:
            schema = f"{schema}, {REVISION_COLUMNS}"
        if not folders:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins and unions with it.
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        if not version.revised_by or len(set(map(_parse_period, folders))) == len(
            folders
        ):
            return df
        revision_rank = rank().over(
            Window.partitionBy(*version.revised_by).orderBy(desc("revision"))
        )
        return (
            df.withColumn("_recency", revision_rank)
            .filter("_recency = 1")
            .drop("_recency")
        )

    def _merge_splinters(self) -> None:
        """Compact a period's folders when too many are at the same compaction level.

        Tiered compaction skips large folders while small ones accumulate, so each row is rewritten O(log n) times.
        """
        version = self._current()
        folders_by_tier = defaultdict(list)
        for folder in version.folders:
            folders_by_tier[_count_merges(folder), _parse_period(folder)].append(folder)
        to_compact = {
            tier: group
            for tier, group in folders_by_tier.items()
            if len(group) > MAX_FOLDERS_PER_PERIOD
        }
        if to_compact:
            level, _ = min(to_compact)
            folders = [
                folder
                for tier, group in to_compact.items()
                if tier[0] == level
                for folder in group
            ]
            self._write(
                self._read_folders(version, folders),
                folders.__contains__,
                None,
                True,
                level + 1,
            )
            self._merge_splinters()

    def _period(self, df: DataFrame) -> Column:
        column = self.spec.divided_by
        if column is None:
            return lit(UNDATED_PERIOD)
        day = (
            col(column)
            if df.schema[column].dataType == DateType()
            else local_date(column)
        )
        return coalesce(_date_to_period(day), lit(UNDATED_PERIOD))

    def _current(self) -> _Version:
        name = self._storage.last_match("_versions/*.json")
        return (
            _Version(**json.loads(self._storage.read_text(f"_versions/{name}")))
            if name
            else _Version()
        )

    def _write(
        self,
        df: DataFrame,
        is_superseded: Callable[[str], bool],
        batch: Batch | None,
        even_if_empty: bool,
        merges: int = 0,
        gathered: bool = False,
    ) -> bool:
        base_version = self._current()
        if base_version.includes(batch):
            return False
        if schema := self.spec.schema:
            df = df.to(
                StructType.fromDDL(
                    f"{schema}, {REVISION_COLUMNS}" if self.spec.revised_by else schema
                )
            )
        added = self._write_files(df, merges, gathered)
        if not added and not even_if_empty:
            return False
        retained = [
            folder for folder in base_version.folders if not is_superseded(folder)
        ]
        version = _Version(
            number=base_version.number + 1,
            schema=schema
            or ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
            folders=retained + added,
            last_batches=base_version.last_batches
            | ({batch.writer: batch.number} if batch else {}),
            revised_by=self.spec.revised_by,
        )
        if self.spec.numbered:
            max_row_id = max(
                self.last_row_id() if retained else 0,
                _max_row_id(self._read_folders(version, added)),
            )
            version = replace(version, last_row_id=max_row_id)
        if not self._storage.publish_text(
            f"_versions/{version.number:012d}.json", json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"Another job wrote version {version.number} of {self.path} first."
            )
        return True

    def _write_files(self, df: DataFrame, merges: int, gathered: bool) -> list[str]:
        """Write `df` to a new, uncommitted folder and return its partition folders."""
        name = f"write-{uuid.uuid4().hex}" + "-merged" * merges
        output_df = df.withColumn("period", self._period(df))
        if self.spec.divided_by:
            # Rebalancing splits skewed months across tasks and coalesces small ones.
            output_df = output_df if gathered else output_df.hint("rebalance", "period")
            output_df = output_df.sortWithinPartitions("period", self.spec.divided_by)
        output_df.write.partitionBy("period").parquet(f"{self.path}/{name}")
        added = self._period_folders(name)
        if not added:
            self._storage.discard(name)
        return added

    def _period_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{entry}"
            for entry in self._storage.names(write_folder)
            if entry.startswith("period=")
        ]


def _parse_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _date_to_period(day: Column) -> Column:
    return year(day) * 100 + month(day)


def _count_merges(folder: str) -> int:
    return folder.count("-merged")


def _max_row_id(df: DataFrame) -> int:
    return max(df.agg(F.max("row_id")).first()[0] or 0, 0)


class Warehouse:
    """The root folder for a job's tables and models. Defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, name: str) -> DataFrame:
        """Read a table in this warehouse by name."""
        return self.table(TableSpec(name)).read()

    def adopt(self, spec: TableSpec, df: DataFrame) -> Table:
        """Return the table, initializing it from `df` if it does not exist."""
        table = self.table(spec)
        if not table.exists():
            table.replace(df)
        return table

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with `df`, and read it back."""
        table = self.table(TableSpec(name))
        table.replace(df, even_if_empty=True)
        return table.read()
