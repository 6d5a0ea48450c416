"""Sliding window statistics over one block of values.

Spark recomputes a sliding frame for every row, which for a two-week median means sorting 336
values each time. These functions take near-constant time per row. Element `i` of a result covers the
window of `size` values ending at `i`, and is NaN if any of them is missing.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Advancing the sliding median by one row costs no more than sorting this many values.
SORTED_VALUES_PER_SLIDE = 64


def shift_values(values: np.ndarray, offset: int) -> np.ndarray:
    """Lag values by `offset` rows, or lead them if `offset` is negative, padding with NaN."""
    result = np.full(len(values), np.nan)
    if offset >= 0:
        result[offset:] = values[: max(len(values) - offset, 0)]
    else:
        result[:offset] = values[-offset:]
    return result


def sliding_median(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the exact sliding median with one sort per batch of adjacent windows.

    Of the values shared by a batch's windows, only the middle ones are median candidates. Each half of the batch shares
    additional values, and merging in each one eliminates a candidate. Halving repeats until each batch is one window.
    """
    result = np.full(len(values), np.nan)
    num_windows = len(values) - size + 1
    if num_windows < 1:
        return result
    batch_size = 2 ** int(np.log2(min((size + 1) // 2, 3 * size**0.5)))
    is_valid = np.isfinite(values)
    padded = np.concatenate(
        [np.where(is_valid, values, 0), np.zeros(-num_windows % batch_size)]
    )
    starts = np.arange(0, num_windows, batch_size)
    shared_values = np.sort(
        sliding_window_view(padded, size - batch_size + 1)[starts + batch_size - 1]
    )
    candidates = np.ascontiguousarray(
        shared_values[:, (size + 1) // 2 - batch_size : size // 2 + 1].T
    )
    while batch_size := batch_size // 2:
        new_indices = (
            np.concatenate([starts + batch_size - 1, starts + size])
            + np.arange(batch_size)[:, None]
        )
        starts = np.concatenate([starts, starts + batch_size])
        candidates = np.hstack([candidates, candidates])
        for value in padded.take(new_indices):
            candidates = np.maximum(candidates[:-1], np.minimum(candidates[1:], value))
    medians = np.empty(len(starts))
    missing_counts = np.concatenate([[0], np.cumsum(~is_valid)])
    medians[starts] = candidates.mean(axis=0)
    result[size - 1 :] = np.where(
        missing_counts[size:] == missing_counts[:-size], medians[:num_windows], np.nan
    )
    return result


def sliding_median_at(values: np.ndarray, size: int, ends: np.ndarray) -> np.ndarray:
    """Compute `sliding_median` at the indices `ends`. Their windows must lie within `values`."""
    first, last = ends.min() - size + 1, ends.max()
    if len(ends) * size > SORTED_VALUES_PER_SLIDE * (last - first + 1):
        return sliding_median(values[first : last + 1], size)[ends - first]
    windows = np.sort(sliding_window_view(values, size)[ends - size + 1])
    return np.where(
        np.isnan(windows[:, -1]),
        np.nan,
        (windows[:, (size - 1) // 2] + windows[:, size // 2]) / 2,
    )


def sliding_std(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the sliding sample standard deviation without the floating-point drift of incremental updates.

    Every window contains exactly one element whose index is a multiple of `size`. Sums accumulate outwards
    from that pivot and are centred on it, so they involve only the window's own values, and a constant
    window gives exactly 0.
    """
    count = len(values)
    if size < 2:
        return np.full(count, np.nan)
    padding = np.full(size - 1, np.nan)
    pivot_windows = sliding_window_view(
        np.concatenate([padding, values, padding]), 2 * size - 1
    )[::size]
    deviations = pivot_windows - values[::size, None]

    def sum_windows(terms: np.ndarray) -> np.ndarray:
        left_sums = np.cumsum(terms[:, size - 1 :: -1], axis=1)[:, ::-1]
        return (left_sums + np.cumsum(terms[:, size - 1 :], axis=1)).ravel()[:count]

    sum_of_squares = sum_windows(deviations**2) - sum_windows(deviations) ** 2 / size
    return np.sqrt(np.maximum(sum_of_squares, 0) / (size - 1))


def approx_sliding_median(
    values: np.ndarray, size: int, rank_error: int, start_pos: int
) -> np.ndarray:
    """Approximate the sliding median to within `rank_error` ranks, computing it once per batch of adjacent windows.

    The windows of `2 * rank_error + 1` consecutive rows share all but `2 * rank_error` of their values,
    so the median of the shared values is used for all of them. Batches are aligned to the start of the series,
    which lies `start_pos` rows before `values`, so the result does not depend on block boundaries.
    """
    batch_size = 2 * rank_error + 1
    shared_size = size - 2 * rank_error
    result = np.full(len(values), np.nan)
    valid_counts = np.concatenate([[0], np.cumsum(~np.isnan(values))])
    valid_ends = (
        np.flatnonzero(valid_counts[size:] - valid_counts[:-size] == size) + size - 1
    )
    if len(valid_ends):
        batch_starts, batch_ids = np.unique(
            valid_ends - (valid_ends + start_pos) % batch_size, return_inverse=True
        )
        result[valid_ends] = np.median(
            sliding_window_view(values, shared_size)[batch_starts - shared_size + 1],
            axis=1,
        )[batch_ids]
    return result
