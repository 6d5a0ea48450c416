import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from wattloom.operators.exponential import (
    EwmaSummary,
    merge_segments,
    compute_running_ewma,
    summarize,
)
from wattloom.operators.rolling import (
    shift_values,
    sliding_median,
    approx_sliding_median,
    sliding_std,
)

numbers = st.floats(-500, 500).map(lambda value: round(value, 2))
series = st.lists(
    st.one_of(*[numbers] * 3, st.just(np.nan)), min_size=1, max_size=60
).map(np.array)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(series, st.integers(-70, 70))
def test_shift_moves_values_and_pads_with_nan(values, offset):
    expected = [
        values[i - offset] if 0 <= i - offset < len(values) else np.nan
        for i in range(len(values))
    ]
    np.testing.assert_array_equal(shift_values(values, offset), expected)


@deterministic_settings
@given(series, st.integers(2, 8))
def test_sliding_median_and_std_match_brute_force(values, size):
    np.testing.assert_allclose(
        sliding_median(values, size),
        brute_force.compute_rolling_statistic(values, size, np.median),
    )
    expected = brute_force.compute_rolling_statistic(
        values, size, brute_force.sample_std
    )
    np.testing.assert_allclose(sliding_std(values, size), expected, atol=1e-9)


def test_sliding_std_is_accurate_after_outlier_leaves_window():
    values = np.array([1e12, *[1e6 + 0.1] * 30, 1e6 + 0.2])
    result = sliding_std(values, 24)
    assert (result[24:31] == 0).all()
    np.testing.assert_allclose(
        result[31], brute_force.sample_std(values[8:]), rtol=1e-8
    )


@deterministic_settings
@given(
    st.lists(numbers, min_size=1, max_size=80),
    st.integers(0, 99),
    st.integers(0, 5),
    st.integers(0, 40),
)
def test_approx_median_stays_within_rank_error(
    values, nan_index, rank_error, first_pos
):
    values, size = (
        np.array(
            [np.nan if i == nan_index else value for i, value in enumerate(values)]
        ),
        12,
    )
    estimate = approx_sliding_median(values, size, rank_error, first_pos)
    np.testing.assert_array_equal(
        np.isnan(estimate), np.isnan(sliding_median(values, size))
    )
    for end in np.flatnonzero(~np.isnan(estimate)):
        sorted_window = np.sort(values[end + 1 - size : end + 1])
        assert (
            sorted_window[size // 2 - 1 - rank_error]
            <= estimate[end]
            <= sorted_window[size // 2 + rank_error]
        )


@deterministic_settings
@given(series, st.integers(1, 40), st.integers(1, 9))
def test_ewma_is_independent_of_segment_boundaries(values, span, n_segments):
    summary, means = EwmaSummary(), []
    for segment in np.array_split(values, n_segments):
        means.extend(compute_running_ewma(segment, span, summary))
        summary = merge_segments(summary, summarize(segment, span), span)
    expected = brute_force.compute_ewma(values, span)
    np.testing.assert_allclose(means, expected, atol=1e-9)
    np.testing.assert_allclose(summary.mean, expected[-1], atol=1e-9)


@deterministic_settings
@given(series)
def test_ewma_with_span_three_handles_missing_values_like_other_spans(values):
    np.testing.assert_allclose(
        compute_running_ewma(values, 3), brute_force.compute_ewma(values, 3), atol=1e-9
    )


@pytest.mark.parametrize("size", [1, 24, 25, 168, 336])
def test_sliding_median_is_exact_for_large_windows_with_single_sort(monkeypatch, size):
    values = np.random.default_rng(size).normal(size=2003).round(2)
    values[[3, 900]] = np.nan
    expected = brute_force.compute_rolling_statistic(values, size, np.median)
    original_sort = np.sort
    sort_sizes = []
    monkeypatch.setattr(
        np,
        "sort",
        lambda windows: sort_sizes.append(windows.size) or original_sort(windows),
    )
    np.testing.assert_array_equal(sliding_median(values, size), expected)
    assert len(sort_sizes) == 1 and sort_sizes[0] < 10 * len(values)
