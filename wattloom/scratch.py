"""Scratch directories and checkpoints on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.storage import Storage

_scoped_scratch_dirs: ContextVar[list[Storage] | None] = ContextVar(
    "scoped_steps", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path under `spark.checkpoint.dir` that nothing has used yet."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/wattloom-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, for reuse by several downstream steps.

    The copy survives executor loss, supports column pruning, and gives Spark accurate size statistics
    for choosing a join strategy. It is deleted when the application ends or the enclosing
    `temporary_steps` block exits. Pass `spark` to read it back in a different session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    _schedule_cleanup(Storage(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Like `materialize`, but avoids columnar encoding for results that are always read in full."""
    spark = df.sparkSession
    _ensure_checkpoint_dir(spark)
    checkpointed_df = df.checkpoint()
    _schedule_cleanup(
        Storage(
            spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    )
    return checkpointed_df


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning and ordering so downstream steps can skip a shuffle and sort.

    Spark records these only when adaptive query execution is off. A separate session keeps that setting
    from affecting other jobs.
    """
    spark = df.sparkSession
    non_adaptive_session = df.sparkSession.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            non_adaptive_session.conf.set(key, value)
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", "false")
    _ensure_checkpoint_dir(spark)
    # Rename the columns; otherwise Spark loses the partitioning when the result is joined back to its source.
    suffix = uuid.uuid4().hex[:8]
    renamed_df = _bind_to_session(df, non_adaptive_session).toDF(
        *(f"{name}_{suffix}" for name in df.columns)
    )
    return _bind_to_session(checkpoint(renamed_df), spark).toDF(*df.columns)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs do not accumulate scratch files."""
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))


def _bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view = f"wattloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _schedule_cleanup(scratch_dir: Storage) -> None:
    scratch_dirs = _scoped_scratch_dirs.get()
    if scratch_dirs is None:
        scratch_dir.discard_on_exit()
    else:
        scratch_dirs.append(scratch_dir)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()
