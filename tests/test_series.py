import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, frame, hour, collect_sorted_rows, to_pandas
from wattloom.operators import folds, joins, windows
from wattloom.operators.blocks import (
    with_series_position,
    split_into_overlapping_blocks,
)
from wattloom.operators.series import Series

SCHEMA = "geo_id bigint, ts timestamp, x double"
N = np.nan
VALUES = [10.0, 20.0, 40.0, 30.0, None, 50.0, 60.0, 80.0, 70.0]
FEATURES = [
    *windows.lag_features("x", [0, 1]),
    *windows.diff_features("x", [1]),
    *windows.rolling_median_features("x", [3]),
    *windows.rolling_std_features("x", [3]),
    *windows.ewma_features("x", [4]),
    *windows.targets("x", [2]),
    windows.forward_fill_feature("x", "latest"),
]
EXPECTED_FEATURES = {
    "x_lag_0_sh1": [N, 10, 20, 40, 30, N, 50, 60, 80],
    "x_lag_1_sh1": [N, N, 10, 20, 40, 30, N, 50, 60],
    "x_diff_1_shifted_1": [N, N, 10, 20, -10, N, N, 10, 20],
    "x_roll_3_median_sh1": [N, N, N, 20, 30, N, N, N, 60],
    "x_roll_3_std_sh1": [N, N, N, 15.275252, 10, N, N, N, 15.275252],
    "x_exp_roll_4_mean_sh1": [
        N,
        10,
        14,
        24.4,
        26.64,
        26.64,
        38.934737,
        47.360842,
        60.416505,
    ],
    "x_h2": [40, 30, N, 50, 60, 80, 70, N, N],
    "latest": [10, 20, 40, 30, 30, 50, 60, 80, 70],
}


@pytest.fixture(scope="module")
def uneven(spark):
    """Return four series: long (with a null run longer than a block), all-null, short and single-row."""
    rng = np.random.default_rng(1)
    rows = [
        (1, hour(i / 7), None if 60 <= i < 130 or i < 25 else rng.normal())
        for i in range(300)
    ]
    rows += (
        [(2, hour(i), None) for i in range(45)]
        + [(3, hour(i), 1.0 * i) for i in range(12)]
        + [(4, hour(0), 1.0)]
    )
    return frame(spark, SCHEMA, [rows[i] for i in rng.permutation(len(rows))])


@pytest.mark.parametrize("keys", [("geo_id",), ()])
@pytest.mark.parametrize("size", [2, 1000])
def test_features_match_expected_values(spark, block_rows, size, keys):
    block_rows(size)
    df = frame(
        spark,
        SCHEMA,
        [(1, hour(i * i), x) for i, x in reversed(list(enumerate(VALUES)))],
    )
    result = to_pandas(Series.of(df, keys).with_features(FEATURES).frame, "ts")
    for name, expected in EXPECTED_FEATURES.items():
        np.testing.assert_allclose(result[name], expected, atol=1e-6, err_msg=name)


@pytest.mark.parametrize(
    "features",
    [
        [
            *windows.lag_features("x", [0, 45], shift=0),
            *windows.diff_features("x", [0, 30], shift=2),
            *windows.targets("x", [1, 41]),
        ],
        [windows.forward_fill_feature("x", "latest")],
        [
            *windows.ewma_features("x", [2, 300], shift=3),
            *windows.rolling_std_features("x", [50]),
        ],
        [windows.ApproxRollingMedian("estimate", "x", 1, 24, rank_error=3)],
    ],
    ids=["offsets", "latest", "exponential", "estimate"],
)
def test_blocks_smaller_than_window_match_unsplit_result(uneven, block_rows, features):
    unsplit_series = Series.of(uneven)
    block_rows(20)
    split_series = Series.of(uneven)
    assert unsplit_series.long is None
    assert collect_sorted_rows(split_series.long.select("geo_id").distinct()) == [
        (1,),
        (2,),
    ]
    assert_same_rows(
        split_series.with_features(features).frame,
        unsplit_series.with_features(features).frame,
    )


def test_features_do_not_leak_from_future_rows_or_other_series(uneven):
    lookback_features = [feature for feature in FEATURES if feature.rows_after == 0]
    is_in_prefix = (col("geo_id") == 1) & (col("ts") < hour(25))
    prefix_df = (
        Series.of(uneven.where(is_in_prefix)).with_features(lookback_features).frame
    )
    assert_same_rows(
        prefix_df,
        Series.of(uneven).with_features(lookback_features).frame.where(is_in_prefix),
    )


def test_feature_array_matches_feature_columns(uneven):
    columns = to_pandas(Series.of(uneven).with_features(FEATURES).frame, "geo_id", "ts")
    feature_array = windows.FeatureArray(FEATURES, "all", missing=-9.0)
    packed = to_pandas(
        Series.of(uneven).with_features(feature_array).frame, "geo_id", "ts"
    )
    np.testing.assert_allclose(
        np.stack(packed["all"]),
        columns[list(EXPECTED_FEATURES)].fillna(-9.0),
        rtol=1e-6,
    )


def test_series_with_identical_timestamps_is_split_into_bounded_blocks(spark):
    df = spark.range(1000).select(
        lit(1).alias("geo_id"), lit(hour(0)).alias("ts"), col("id").alias("row_id")
    )
    numbered_df = with_series_position(df, ["geo_id"], ["ts", "row_id"])
    assert numbered_df.where("_pos = row_id AND _length = 1000").count() == 1000
    block_sizes = (
        split_into_overlapping_blocks(numbered_df, 100, before=7, after=3)
        .groupBy("_block")
        .count()
    )
    assert [size for _, size in collect_sorted_rows(block_sizes)] == [
        103,
        *[110] * 8,
        107,
    ]


def test_totals_use_salted_join_above_broadcast_limit(uneven, block_rows, monkeypatch):
    totals = {"highest": F.max("x")}
    expected = Series.of(uneven).with_totals(totals).frame
    block_rows(20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(Series.of(uneven).with_totals(totals).frame, expected)


def test_expanding_folds_exclude_gap_rows_before_each_test_block(spark):
    rows = [(1, hour(i), 0.0) for i in range(20)] + [
        (2, hour(i), 0.0) for i in range(5)
    ]
    blocks_df = folds.with_fold_blocks(
        Series.of(frame(spark, SCHEMA, rows)).numbered().frame
    )
    block_sizes = collect_sorted_rows(
        blocks_df.groupBy("geo_id", "block", "n_train").count()
    )
    assert block_sizes == [
        (1, 0, 0, 5),
        (1, 1, 5, 3),
        (1, 2, 8, 3),
        (1, 3, 11, 3),
        (1, 4, 14, 3),
        (1, 5, 17, 3),
    ]
    last_train_positions = (
        folds.expand_training_folds(blocks_df, "fold", gap=6)
        .groupBy("fold")
        .agg(F.max("pos"))
    )
    assert collect_sorted_rows(last_train_positions) == [
        (2, 1),
        (3, 4),
        (4, 7),
        (5, 10),
    ]
