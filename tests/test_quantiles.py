import random

import numpy as np
import pytest


def test_upper_fence_outliers_brute_force(spark):
    from ordermart.operators.profiling import upper_fence_outliers
    rnd = random.Random(3)
    rows = [(f"k{i:03d}", float(rnd.choice([1, 2, 3, 5, 8, 13, 40, 90]))) for i in range(200)]
    rows += [("null", None)]
    out = upper_fence_outliers(spark.createDataFrame(rows, "k string, v double"), "v", "k",
                               n=5).collect()
    vals = np.array([v for _, v in rows if v is not None])
    p25, p75 = np.percentile(vals, 25), np.percentile(vals, 75)
    fence = p75 + 1.5 * (p75 - p25)
    expected = sorted([(k, v) for k, v in rows if v is not None], key=lambda r: (-r[1], r[0]))[:5]
    assert [(r.k, r.v) for r in out] == expected
    assert all(r.fence == pytest.approx(fence) and r.outlier_count == int((vals > fence).sum())
               for r in out)
