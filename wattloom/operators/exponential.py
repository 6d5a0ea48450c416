"""Exponentially weighted moving averages (EWMA) over series of any length.

With `a = 2 / (span + 1)`, the first value initializes the mean `y`, a null row leaves it unchanged, and a
value `x` after `g` null rows updates it to `(d*y + a*x) / (d + a)` with `d = (1 - a) ** (g + 1)`.

The EWMA depends on all earlier rows, so overlapping blocks cannot give an exact result. However, each
update is linear in `y`, so a segment of rows can be summarized in five numbers. Segments are summarized
in parallel, and a prefix scan over the summaries gives the exact mean at the start of each segment.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wattloom.operators.arrow import column_to_numpy, sort_group

SUMMARY_TYPE = ArrayType(ArrayType(DoubleType()))


class EwmaSummary(NamedTuple):
    """Mergeable EWMA state for a segment of consecutive rows. The default represents an empty segment."""

    nulls_before: float = 0.0
    first: float = np.nan
    first_weight: float = 1.0
    mean: float = np.nan
    nulls_after: float = 0.0


def compute_running_ewma(
    values: np.ndarray, span: int, prefix_summary: EwmaSummary = EwmaSummary()
) -> np.ndarray:
    """Return the EWMA after each value, resuming from the `prefix_summary` of the series' earlier rows."""
    is_valid = ~np.isnan(values)
    if not is_valid.any():
        return np.full(len(values), prefix_summary.mean)
    start = is_valid.argmax()
    if not np.isnan(prefix_summary.mean):
        values = values.copy()
        values[start] += _decay_factor(span, prefix_summary.nulls_after + start) * (
            prefix_summary.mean - values[start]
        )
    means = pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy(copy=True)
    means[:start] = prefix_summary.mean
    return means


def summarize(values: np.ndarray, span: int) -> EwmaSummary:
    valid_idx = np.flatnonzero(~np.isnan(values))
    if not len(valid_idx):
        return EwmaSummary(nulls_before=float(len(values)))
    first_weight = np.prod(_decay_factor(span, np.diff(valid_idx) - 1))
    mean = compute_running_ewma(values, span)[-1]
    return EwmaSummary(
        *map(
            float,
            (
                valid_idx[0],
                values[valid_idx[0]],
                first_weight,
                mean,
                len(values) - 1 - valid_idx[-1],
            ),
        )
    )


def merge_segments(left: EwmaSummary, right: EwmaSummary, span: int) -> EwmaSummary:
    """Merge the summaries of two adjacent segments, where `left` precedes `right`."""
    if np.isnan(left.first):
        return right._replace(nulls_before=left.nulls_before + right.nulls_before)
    if np.isnan(right.first):
        return left._replace(nulls_after=left.nulls_after + right.nulls_before)
    left_weight = right.first_weight * _decay_factor(
        span, left.nulls_after + right.nulls_before
    )
    return left._replace(
        first_weight=left.first_weight * left_weight,
        mean=right.mean + left_weight * (left.mean - right.first),
        nulls_after=right.nulls_after,
    )


def summarize_segments(
    df: DataFrame,
    segment_keys: Sequence[str],
    order_by: str,
    ewma_specs: Sequence[tuple[str, int]],
) -> DataFrame:
    """Return each segment's last `order_by` value, `n_rows`, and a `summary` with one `EwmaSummary` per (column, span)."""
    key_columns = [*segment_keys, order_by]

    def summarize_group(table: pa.Table) -> pa.Table:
        table = sort_group(table, [order_by])
        summaries = [
            list(summarize(column_to_numpy(table, column), span))
            for column, span in ewma_specs
        ]
        last_row = table.select(key_columns).slice(table.num_rows - 1)
        return last_row.append_column("n_rows", [[table.num_rows]]).append_column(
            "summary", pa.array([summaries])
        )

    projected_df = df.select(
        *dict.fromkeys([*key_columns, *(column for column, _ in ewma_specs)])
    )
    schema = (
        StructType([df.schema[key] for key in key_columns])
        .add("n_rows", "long")
        .add("summary", SUMMARY_TYPE)
    )
    return projected_df.groupBy(*segment_keys).applyInArrow(summarize_group, schema)


def accumulate_segments(
    summaries_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spans: Sequence[int],
) -> DataFrame:
    """Make each `summary` cumulative from the start of its series, using a single pass with constant state."""

    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, acc = None, []
        for batch in batches:
            cumulative_summaries = []
            for row in batch.select([*keys, "summary"]).to_pylist():
                summaries = row.pop("summary")
                if row != current_key:
                    current_key, acc = row, [EwmaSummary()] * len(spans)
                acc = [
                    merge_segments(left, EwmaSummary(*right), span)
                    for left, right, span in zip(acc, summaries, spans)
                ]
                cumulative_summaries.append([list(summary) for summary in acc])
            field = batch.schema.field("summary")
            yield batch.set_column(
                batch.schema.get_field_index("summary"),
                field,
                pa.array(cumulative_summaries, field.type),
            )

    partitioned_df = (
        summaries_df.repartition(*keys) if keys else summaries_df.repartition(1)
    )
    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        prefix_scan, summaries_df.schema
    )


def _decay_factor(span: int, n_nulls: float | np.ndarray) -> float | np.ndarray:
    """Return the weight of the previous mean when a new value follows `n_nulls` null rows."""
    alpha = 2 / (span + 1)
    decayed_weight = (1 - alpha) ** (n_nulls + 1)
    return decayed_weight / (decayed_weight + alpha)
