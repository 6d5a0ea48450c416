"""Sort-based exact deduplication. Content is compared byte for byte, so hash collisions cannot cause false matches."""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from wattloom.llm.batches import map_batches
from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize

SPLITTER_BYTES = 64


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Spark's `lower` also changes non-ASCII letters, and `translate` is far slower."""

    def lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return arrow_udf(lower, "string")(text)


def find_copies(
    documents: DataFrame,
    content: Column | str = "text",
    *,
    id_column: str = "doc_id",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group exact duplicates by comparing `content`, a text column or its normalised form, byte for byte.

    Returns one row per input row: the id, `keep_id`, `group_size`, `kept` and the `text_sha256` of the content.
    Exactly one row per group is kept, even if that row is duplicated. Null content counts as empty. A null id is
    kept only if its group has no non-null id, and empty input returns no rows.

    Rows are range-partitioned on sampled boundaries, each partition is sorted externally, and every row is compared
    in full with the previous one. The partition key is a content prefix, a hash and the id. This keeps the sample
    small regardless of text length and avoids skew from large duplicate groups or common prefixes. Runs that may
    cross a partition or batch boundary are then merged on their full content, using one row per run.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    keep_agg, id_order = (
        (F.min, asc_nulls_last("id"))
        if keep == "smallest"
        else (F.max, desc_nulls_last("id"))
    )
    df = documents.select(
        col(id_column).alias("id"),
        coalesce(content, lit("")).cast("binary").alias("bytes"),
    )
    range_keys = [substring("bytes", 1, SPLITTER_BYTES), col("hash")]
    sorted_df = (
        df.withColumn("hash", xxhash64("bytes"))
        .repartitionByRange(*range_keys, id_order)
        .sortWithinPartitions(*range_keys, "bytes", id_order)
        .withColumns(
            {
                "text_sha256": sha2("bytes", 256),
                "position": monotonically_increasing_id(),
            }
        )
    )
    id_type = df.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, text_sha256 string, head_id {id_type}, run_size long, is_head boolean,"
        "run long, bytes binary"
    )
    runs = materialize(map_batches(sorted_df, _find_duplicate_runs, schema))

    boundary_runs = runs.filter(col("bytes").isNotNull())
    groups = boundary_runs.groupBy("bytes").agg(
        F.sum("run_size").alias("size"),
        coalesce(
            keep_agg(when(col("id").isNotNull(), struct("id", "run"))),
            F.min(struct("id", "run")),
        ).alias("winner"),
    )
    merged = materialize(
        boundary_runs.join(materialize(groups).hint("merge"), "bytes").select(
            "run", "size", "winner"
        )
    )
    return runs.join(broadcast_if_small(merged), "run", "left").select(
        col("id").alias(id_column),
        coalesce("winner.id", "head_id").alias("keep_id"),
        coalesce("size", "run_size").alias("group_size"),
        (col("is_head") & coalesce(col("winner.run") == col("run"), lit(True))).alias(
            "kept"
        ),
        "text_sha256",
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of identical content in each sorted batch.

    A run can cross a batch boundary only if it shares its hash with the batch's first or last row.
    The first row of each such run retains its bytes so that the runs can be merged later.
    """
    for batch in filter(len, batches):
        content = batch["bytes"]
        hashes = batch["hash"].to_numpy()
        is_head = np.concatenate(
            [
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            ]
        )
        run_starts = np.flatnonzero(is_head)
        run_idx = np.cumsum(is_head) - 1
        is_boundary_run = (hashes == hashes[0]) | (hashes == hashes[-1])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_sha256": batch["text_sha256"],
                "head_id": batch["id"].take(run_starts[run_idx]),
                "run_size": np.bincount(run_idx)[run_idx],
                "is_head": is_head,
                "run": batch["position"].take(run_starts[run_idx]),
                "bytes": content.take(
                    pa.array(np.arange(len(run_idx)), mask=~(is_head & is_boundary_run))
                ),
            }
        )
