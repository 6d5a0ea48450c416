"""Brute-force reference implementations for checking the library on small inputs."""

import math

import numpy as np
import pandas as pd

from wattloom.market import N_FOLDS, HORIZON, ZONE


def compute_ewma(values, span: int) -> np.ndarray:
    """Iteratively compute the exponentially weighted moving average at each position."""
    alpha = 2 / (span + 1)
    mean = math.nan
    null_count = 0
    means = []
    for value in values:
        if math.isnan(value):
            null_count += 1
        else:
            decay = (1 - alpha) ** (null_count + 1)
            mean = (
                value
                if math.isnan(mean)
                else (decay * mean + alpha * value) / (decay + alpha)
            )
            null_count = 0
        means.append(mean)
    return np.array(means)


def compute_rolling_statistic(values, size: int, statistic) -> np.ndarray:
    """Apply `statistic` to each trailing window of `size` values, recomputing it from scratch."""
    values = np.asarray(values, dtype=float)
    return np.array(
        [
            statistic(values[i + 1 - size : i + 1]) if i + 1 >= size else np.nan
            for i in range(len(values))
        ]
    )


def sample_std(values: np.ndarray) -> float:
    return np.std(values, ddof=1)


class AreaSeries:
    """The time-ordered rows and forecast origins of a single area."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.reset_index(drop=True)
        local_ts = self.rows.ts.dt.tz_convert(ZONE).dt.tz_localize(None).dt.floor("h")
        elapsed_hours = ((local_ts - local_ts[0]) / pd.Timedelta(hours=1)).to_numpy()
        self.hours = local_ts.dt.hour.to_numpy()
        self.inputs = np.column_stack(
            [elapsed_hours + 1, *(elapsed_hours % 24 == j for j in range(1, 24))]
        )
        self.targets = np.column_stack(
            [self.rows.price.shift(-h) for h in range(1, HORIZON + 1)]
        )
        self.origins = np.flatnonzero(~np.isnan(self.targets).any(axis=1))

    def folds(self, gap: int = 0):
        """Yield (fold number, train indices, test indices) for each cross-validation fold."""
        test_size = len(self.origins) // (N_FOLDS + 1)
        for fold in range(1, N_FOLDS + 1) if test_size else ():
            test_start = len(self.origins) - (N_FOLDS + 1 - fold) * test_size
            if test_start > gap:
                yield fold, self.origins[: test_start - gap], self.origins[
                    test_start : test_start + test_size
                ]

    def ridge(self, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit a ridge regression and return its coefficients (intercept first) and predictions for all rows."""
        std = self.inputs[train].std(axis=0)
        scaled = (self.inputs - self.inputs[train].mean(axis=0)) / np.where(
            std > 0, std, np.inf
        )
        design = np.column_stack([np.ones(len(scaled)), scaled])
        penalty = np.eye(design.shape[1])[1:]
        augmented_targets = np.vstack(
            [self.targets[train], np.zeros((len(penalty), HORIZON))]
        )
        coefficients = np.linalg.lstsq(
            np.vstack([design[train], penalty]), augmented_targets, rcond=None
        )[0]
        return coefficients, design @ coefficients

    def hourly_mean(self, train: np.ndarray, row: int) -> np.ndarray:
        same_hour = train[self.hours[train] == self.hours[row]]
        return self.targets[same_hour if len(same_hour) else train].mean(axis=0)


def build_area_series(
    rows: pd.DataFrame, min_origins: int = 1
) -> dict[int, AreaSeries]:
    series_by_area = {
        geo_id: AreaSeries(group.sort_values("ts"))
        for geo_id, group in rows.groupby("geo_id")
    }
    return {
        geo_id: area
        for geo_id, area in series_by_area.items()
        if len(area.origins) >= min_origins
    }


def mean_rmse(errors: np.ndarray) -> float:
    """Return the RMSE averaged over forecast horizons (one per column)."""
    return np.sqrt((errors**2).mean(axis=0)).mean()


def pooled_rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))
