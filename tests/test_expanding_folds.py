"""Compare fitting expanding folds from per-block sums with fitting each fold on its own copy of the rows."""

import numpy as np
import pytest

from tests.helpers import frame, hour, collect_sorted_rows, to_pandas
from wattloom.operators.folds import expand_training_folds, with_fold_blocks

SERIES_LENGTHS = (3, 6, 7, 50, 333)
FOLDS_AND_GAPS = [(5, 0), (2, 24)]


@pytest.fixture(scope="module")
def origins(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, hour(i), i, n, 40_000.0 + i, rng.normal(i, 9, 2).tolist())
        for n in SERIES_LENGTHS
        for i in range(n)
    ]
    schema = "geo_id bigint, ts timestamp, pos bigint, series_rows bigint, trend double, target array<double>"
    return frame(spark, schema, rows)


@pytest.mark.parametrize(("folds", "gap"), FOLDS_AND_GAPS)
def test_fold_trains_on_all_rows_before_test_block_excluding_gap(origins, folds, gap):
    training_df = expand_training_folds(
        with_fold_blocks(origins, folds, gap), "fold", folds, gap
    )
    assert collect_sorted_rows(training_df.select("geo_id", "fold", "pos")) == [
        (n, fold, position)
        for n in SERIES_LENGTHS
        if n > folds
        for fold in range(1, folds + 1)
        for position in range(n - (folds + 1 - fold) * (n // (folds + 1)) - gap)
    ]
