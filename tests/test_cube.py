"""Check the cube's box plot statistics against NumPy and verify its shuffle volume."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import frame, hour, get_shuffle_metrics
from wattloom.operators import summaries

SCHEMA = "geo_id bigint, ts timestamp, kind string, part int, smooth double, tied double, rising double"
DIMENSIONS = ["kind", "part"]
MEASURES = ["smooth", "tied", "rising"]


@pytest.mark.parametrize("rows_per_block", [50_000, 700])
def test_box_stats_are_exact_without_shuffling_rows_per_cell(
    spark, block_rows, rows_per_block
):
    block_rows(rows_per_block)
    rng = np.random.default_rng(2)
    rows = [(7, hour(0), None, 0, 1.0, None, None), (8, hour(0), *[None] * 5)]
    for i in range(4000):
        kind = "rare" if i % 997 == 0 else None if i % 50 == 0 else "usual"
        smooth = None if i % 13 == 0 else rng.standard_t(2)
        rows.append(
            (
                int(i < 300),
                hour(i),
                kind,
                i % 3,
                smooth,
                float(rng.poisson(0.4)),
                float(i**3),
            )
        )
    cube_df = summaries.build_cube(frame(spark, SCHEMA, rows), DIMENSIONS, MEASURES)
    actual = {
        (row.geo_id, row.x, row.x_value, row.y): row[6:]
        for row in cube_df.collect()
        if row.color == "all"
    }

    input_pdf = pd.DataFrame(
        rows, columns=["geo_id", "ts", *DIMENSIONS, *MEASURES]
    ).astype({"part": "Int64"})
    expected = {}
    for x in DIMENSIONS:
        for y in MEASURES:
            for (area, label), values in input_pdf.dropna(subset=y).groupby(
                ["geo_id", x]
            )[y]:
                q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
                fence_margin = 1.5 * (q3 - q1) + 1e-9
                inliers = values[values.between(q1 - fence_margin, q3 + fence_margin)]
                box_stats = (
                    q1,
                    median,
                    q3,
                    inliers.min(),
                    inliers.max(),
                    len(values) - len(inliers),
                )
                expected[area, x, str(label), y] = pytest.approx(
                    (len(values), values.mean(), *box_stats), rel=1e-12
                )
    assert actual == expected
    assert sum(records for records, _ in get_shuffle_metrics(cube_df)) < 3 * len(rows)
