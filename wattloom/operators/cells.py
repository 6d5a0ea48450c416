"""Exact box plot statistics for multiple measures and dimensions, without exploding rows for every combination.

A cell holds a series' values of measure `y` where dimension `x` equals `x_value`. Rows are shuffled
in wide format, and each task sorts the cells of one block at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, flatten
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.operators.arrow import column_to_numpy

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

CELL_KEYS = ("x", "x_value", "y")
BOX_SCHEMA = (
    "n long, total double, q1 double, median double, q3 double, "
    "whisker_low double, whisker_high double, n_outliers long"
)


@dataclass(frozen=True)
class Cells:
    keys: Sequence[str]
    dimensions: Sequence[str]
    measures: Sequence[str]

    def boxes(self, df: DataFrame) -> DataFrame:
        """Compute the count, sum and box plot statistics of each cell, for series that fit in one block."""
        return self._describe(df, self.keys, _compute_box_stats, BOX_SCHEMA)

    def boxes_of_blocks(self, df: DataFrame) -> DataFrame:
        """Compute the same statistics as `boxes` for series of any length. Requires a `block` column.

        The first pass bounds the quartiles using the min, max and size of each block's sorted runs. The second counts
        each distinct value within those bounds to get exact quartiles. The third computes whiskers and outliers.
        """
        group_keys = [*self.keys, "block"]
        cell_keys = [*self.keys, *CELL_KEYS]
        bounds_df = None

        @arrow_udf("array<double>")
        def compute_bounds(cell_runs: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _compute_quartile_bounds(*runs.values.to_numpy().reshape(-1, 3).T)
                    for runs in cell_runs
                ]
            )

        for split_func in (_split_into_even_runs, _split_runs_at_bounds):
            grouped_runs = self._describe(
                df, group_keys, split_func, "runs array<double>", bounds_df
            ).groupBy(*cell_keys)
            merged_df = grouped_runs.agg(
                collect_list("block").alias("blocks"),
                flatten(collect_list("runs")).alias("runs"),
            )
            cell_bounds_df = merged_df.select(
                *cell_keys, "blocks", compute_bounds("runs").alias("bounds")
            )
            bounds_df = cell_bounds_df.select(
                *cell_keys, "bounds", explode("blocks").alias("block")
            )
        return (
            self._describe(df, group_keys, _compute_box_stats, BOX_SCHEMA, bounds_df)
            .groupBy(*cell_keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("n", "total", "n_outliers")),
                *(F.min(name).alias(name) for name in (*QUARTILES, "whisker_low")),
                F.max("whisker_high").alias("whisker_high"),
            )
        )

    def _describe(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        stats_func: Callable,
        schema: str,
        bounds: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per group and cell by applying `stats_func` to its sorted values and optional `bounds`."""
        stats_schema = StructType.fromDDL(
            f"x string, x_value string, y string, {schema}"
        )
        output_schema = StructType(
            [*(df.schema[name] for name in group_keys), *stats_schema]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def compute_stats(table: pa.Table, bounds_table: pa.Table | None) -> pa.Table:
            key = [table[name][0].as_py() for name in group_keys]
            bounds_by_cell = {
                tuple(map(row.get, CELL_KEYS)): [row["bounds"]]
                for row in (bounds_table.to_pylist() if bounds_table else [])
            }
            results = [
                (*key, *cell, *stats_func(values, *bounds_by_cell.get(cell, [])))
                for cell, values in self._sorted(table)
            ]
            return pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in results], arrow_schema
            )

        groups = df.select(
            *group_keys,
            *(
                col(x).cast("string").alias(f"_x{i}")
                for i, x in enumerate(self.dimensions)
            ),
            *(
                col(y).cast("double").alias(f"_y{i}")
                for i, y in enumerate(self.measures)
            ),
        ).groupBy(*group_keys)
        if bounds is None:
            return groups.applyInArrow(
                lambda table: compute_stats(table, None), output_schema
            )
        return groups.cogroup(bounds.groupBy(*group_keys)).applyInArrow(
            compute_stats, output_schema
        )

    def _sorted(
        self, table: pa.Table
    ) -> Iterator[tuple[tuple[str, str, str], np.ndarray]]:
        measure_matrix = np.array(
            [column_to_numpy(table, f"_y{i}") for i in range(len(self.measures))]
        )
        for i, x in enumerate(self.dimensions):
            labels = table[f"_x{i}"].combine_chunks().dictionary_encode()
            codes = labels.indices.fill_null(len(labels.dictionary)).to_numpy()
            indices_by_label = np.split(np.argsort(codes), np.bincount(codes).cumsum())
            for label, row_indices in zip(
                labels.dictionary.to_pylist(), indices_by_label
            ):
                for y, values in zip(
                    self.measures, np.sort(measure_matrix.take(row_indices, axis=1))
                ):
                    if n_valid := values.searchsorted(np.nan):
                        yield (x, label, y), values[:n_valid]


def _get_quartile_positions(count: float) -> np.ndarray:
    return np.array(list(QUARTILES.values())) * (count - 1)


def _compute_box_stats(
    values: np.ndarray, bounds: Sequence[float] | None = None
) -> tuple:
    """Compute box plot statistics for a whole cell, or partial statistics for a block given the cell's exact `bounds`."""
    if bounds is None:
        positions = _get_quartile_positions(len(values))
        bounds = (
            values[np.floor(positions).astype(int)],
            values[np.ceil(positions).astype(int)],
            positions,
        )
    lower, upper, positions = np.reshape(bounds, (3, -1))
    q1, median, q3 = lower + positions % 1 * (upper - lower)
    fence_distance = (q3 - q1) * WHISKER_IQR_MULTIPLIER + FENCE_TOLERANCE
    inliers = values[
        values.searchsorted(q1 - fence_distance) : values.searchsorted(
            q3 + fence_distance, "right"
        )
    ]
    whiskers = (inliers[0], inliers[-1]) if len(inliers) else (None, None)
    # Use a cumulative sum to match the floating-point rounding of Spark's sum over the sorted values.
    return (
        len(values),
        values.cumsum()[-1],
        q1,
        median,
        q3,
        *whiskers,
        len(values) - len(inliers),
    )


def _compute_quartile_bounds(
    run_mins: np.ndarray, run_maxes: np.ndarray, run_sizes: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the value before each quartile, an upper bound on the value after, and its position."""

    def get_values_at_ranks(ranks: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
        order = np.argsort(endpoints)
        return endpoints[order[run_sizes[order].cumsum().searchsorted(ranks, "right")]]

    positions = _get_quartile_positions(run_sizes.sum())
    return np.concatenate(
        [
            get_values_at_ranks(np.floor(positions), run_mins),
            get_values_at_ranks(np.ceil(positions), run_maxes),
            positions,
        ]
    )


def _split_into_even_runs(values: np.ndarray) -> tuple[np.ndarray]:
    return _summarize_runs(values, np.arange(0, len(values), math.isqrt(len(values))))


def _split_runs_at_bounds(
    values: np.ndarray, bounds: Sequence[float]
) -> tuple[np.ndarray]:
    """Summarize values as one run per distinct value within the quartile bounds and one per range outside them."""
    lower, upper, _ = np.reshape(bounds, (3, -1))
    starts = values.searchsorted(lower)
    ends = values.searchsorted(upper, "right")
    return _summarize_runs(
        values,
        np.concatenate(
            [
                ends,
                *(
                    values.searchsorted(values[start:end])
                    for start, end in zip(starts, ends)
                ),
            ]
        ),
    )


def _summarize_runs(values: np.ndarray, split_indices: np.ndarray) -> tuple[np.ndarray]:
    """Return the (min, max, size) of each run, flattened into one array."""
    boundaries = np.union1d(split_indices, [0, len(values)])
    return (
        np.column_stack(
            [values[boundaries[:-1]], values[boundaries[1:] - 1], np.diff(boundaries)]
        ).ravel(),
    )
