"""Lag, lead and rolling window features, computed by `Series.with_features`.

Offsets count rows, not hours. `shift` lags a feature by that many rows; the default of 1
excludes the current row's value.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import lag, last
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from wattloom.market import HORIZON
from wattloom.operators.arrow import column_to_numpy
from wattloom.operators.exponential import EwmaSummary, compute_running_ewma
from wattloom.operators.rolling import (
    sliding_median_at,
    shift_values,
    sliding_median,
    approx_sliding_median,
    sliding_std,
)

# In rows of an hourly series: lag and difference offsets, and window sizes of one day, one week and two weeks.
DISTANCES = (0, 1, 8, 16, 24, 48, 72, 168, 336)
WINDOW_SIZES = (24, 168, 336)

ARROW_BATCH_ROWS = 4096


@dataclass(frozen=True)
class BlockStartState:
    """State carried into a block: the number of preceding rows and their EWMA summaries by feature name."""

    pos: int = 0
    earlier: Mapping[str, EwmaSummary] = field(default_factory=dict)


@dataclass(frozen=True)
class Feature:
    """A column `name` derived from a window of `size` rows of `column`, ending `shift` rows before the current row."""

    name: str
    column: str
    shift: int
    size: int = 1

    @property
    def rows_before(self) -> int:
        return max(self.shift + self.size - 1, 0)

    @property
    def rows_after(self) -> int:
        return max(-self.shift, 0)

    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        raise NotImplementedError

    def at(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Evaluate the feature at the given positions of a complete series."""
        return shift_values(self.unshifted(values, BlockStartState()), self.shift).take(
            positions
        )


class NativeFeature(Feature):
    """A feature that Spark's built-in window functions compute in constant time per row."""

    def over(self, window: WindowSpec) -> Column:
        raise NotImplementedError


class Lag(NativeFeature):
    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        return values

    def over(self, window: WindowSpec) -> Column:
        return lag(self.column, self.shift).over(window)


class Diff(NativeFeature):
    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        return values - shift_values(values, self.size - 1)

    def over(self, window: WindowSpec) -> Column:
        end_value, start_value = (
            lag(self.column, self.shift + offset).over(window)
            for offset in (0, self.size - 1)
        )
        return end_value - start_value


class RollingMedian(Feature):
    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        return sliding_median(values, self.size)

    def at(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ends = positions - self.shift
        result = np.full(len(positions), np.nan)
        in_bounds = (ends >= self.size - 1) & (ends < len(values))
        if in_bounds.any():
            result[in_bounds] = sliding_median_at(values, self.size, ends[in_bounds])
        return result


class RollingStd(Feature):
    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        return sliding_std(values, self.size)


@dataclass(frozen=True, kw_only=True)
class ApproxRollingMedian(Feature):
    rank_error: int

    def __post_init__(self):
        if not 0 <= 2 * self.rank_error < self.size:
            raise ValueError("The rank error must be less than half the window size.")

    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        return approx_sliding_median(values, self.size, self.rank_error, state.pos)


@dataclass(frozen=True, kw_only=True)
class ExponentialMean(Feature):
    span: int

    def unshifted(self, values: np.ndarray, state: BlockStartState) -> np.ndarray:
        return compute_running_ewma(
            values, self.span, state.earlier.get(self.name, EwmaSummary())
        )


class ForwardFill(ExponentialMean, NativeFeature):
    """Forward fill as an EWMA of span 1, which retains only the last value and carries it across any number of blocks."""

    def over(self, window: WindowSpec) -> Column:
        return last(self.column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -self.shift)
        )


def lag_features(
    column: str, offsets: Iterable[int] = DISTANCES, shift: int = 1, prefix: str = ""
) -> list[Feature]:
    """Define a lag of `shift + i` rows for each offset `i`."""
    return [
        Lag(f"{prefix or column}_lag_{i}_sh{shift}", column, shift + i) for i in offsets
    ]


def diff_features(
    column: str, offsets: Iterable[int] = DISTANCES, shift: int = 1, prefix: str = ""
) -> list[Feature]:
    """Define a difference over `i` rows for each offset `i`, lagged by `shift` rows."""
    return [
        Diff(f"{prefix or column}_diff_{i}_shifted_{shift}", column, shift, i + 1)
        for i in offsets
    ]


def rolling_median_features(
    column: str, sizes: Iterable[int] = WINDOW_SIZES, shift: int = 1, prefix: str = ""
) -> list[Feature]:
    """Define an exact rolling median for each window size, null if any value in the window is missing."""
    return [
        RollingMedian(f"{prefix or column}_roll_{n}_median_sh{shift}", column, shift, n)
        for n in sizes
    ]


def rolling_std_features(
    column: str, sizes: Iterable[int] = WINDOW_SIZES, shift: int = 1, prefix: str = ""
) -> list[Feature]:
    """Define a rolling sample standard deviation for each window size, null if any value in the window is missing."""
    return [
        RollingStd(f"{prefix or column}_roll_{n}_std_sh{shift}", column, shift, n)
        for n in sizes
    ]


def ewma_features(
    column: str, spans: Iterable[int] = WINDOW_SIZES, shift: int = 1, prefix: str = ""
) -> list[Feature]:
    """Define an exponentially weighted moving average (EWMA) over all preceding rows for each span."""
    return [
        ExponentialMean(
            f"{prefix or column}_exp_roll_{n}_mean_sh{shift}", column, shift, span=n
        )
        for n in spans
    ]


def forward_fill_feature(column: str, name: str) -> Feature:
    """Define a forward fill: the most recent non-null value, including the current row."""
    return ForwardFill(name, column, shift=0, span=1)


def targets(
    column: str, horizons: Iterable[int] = range(1, HORIZON + 1)
) -> list[Feature]:
    """Define a forecast target for each horizon `h`: the value `h` rows ahead."""
    return [Lag(f"{column}_h{h}", column, -h) for h in horizons]


@dataclass(frozen=True)
class FeatureColumns:
    """Features laid out as one double column each."""

    features: Sequence[Feature]

    @property
    def fields(self) -> list[StructField]:
        return [StructField(feature.name, DoubleType()) for feature in self.features]

    @property
    def is_native(self) -> bool:
        return all(isinstance(feature, NativeFeature) for feature in self.features)

    @property
    def measures(self) -> list[str]:
        """The distinct input columns of the features."""
        return list(dict.fromkeys(feature.column for feature in self.features))

    @property
    def means(self) -> list[ExponentialMean]:
        """The EWMA-based features, which depend on all preceding rows."""
        return [
            feature for feature in self.features if isinstance(feature, ExponentialMean)
        ]

    @property
    def rows_before(self) -> int:
        return max(feature.rows_before for feature in self.features)

    @property
    def rows_after(self) -> int:
        return max(feature.rows_after for feature in self.features)

    def over(self, window: WindowSpec) -> dict[str, Column]:
        return {
            feature.name: feature.over(window).cast("double")
            for feature in self.features
        }

    def append_to(self, table: pa.Table, state: BlockStartState) -> pa.Table:
        """Append the features to a table of consecutive, ordered rows of one series."""
        inputs = {column: column_to_numpy(table, column) for column in self.measures}
        results = [
            shift_values(
                feature.unshifted(inputs[feature.column], state), feature.shift
            )
            for feature in self.features
        ]
        names = [*table.column_names, *(new_field.name for new_field in self.fields)]
        output_table = pa.table([*table.columns, *self._arrays(results)], names=names)
        return pa.Table.from_batches(output_table.to_batches(ARROW_BATCH_ROWS))

    def _arrays(self, results: Sequence[np.ndarray]) -> list[pa.Array]:
        return [pa.array(values, from_pandas=True) for values in results]


@dataclass(frozen=True)
class FeatureArray(FeatureColumns):
    """Features packed into one array of floats with `missing` for null, which keeps plans narrow and rows small."""

    name: str
    missing: float

    @property
    def fields(self) -> list[StructField]:
        return [StructField(self.name, ArrayType(FloatType()))]

    @property
    def is_native(self) -> bool:
        return False

    def at(
        self,
        table: pa.Table,
        positions: np.ndarray,
        skip_features: Collection[str] = (),
    ) -> np.ndarray:
        """Return a feature-by-position matrix for a complete, ordered series, leaving `skip_features` as `missing`."""
        inputs = {column: column_to_numpy(table, column) for column in self.measures}
        values = np.full((len(self.features), len(positions)), self.missing, np.float32)
        for row, feature in zip(values, self.features):
            if feature.name not in skip_features:
                row[:] = feature.at(inputs[feature.column], positions)
        return np.nan_to_num(values, copy=False, nan=self.missing)

    def _arrays(self, results: Sequence[np.ndarray]) -> list[pa.Array]:
        flat = np.nan_to_num(
            np.array(results, dtype=np.float32).T.ravel(), copy=False, nan=self.missing
        )
        return [
            pa.ListArray.from_arrays(
                np.arange(0, len(flat) + 1, len(results), dtype=np.int32), flat
            )
        ]
