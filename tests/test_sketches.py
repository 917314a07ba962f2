"""The heavy-hitter sketch on skewed input against exact counts."""

import numpy as np
import pandas as pd

from quill.operators.sketches import heavy_hitters


def test_heavy_hitters_on_skewed_keys(spark):
    rng = np.random.default_rng(11)
    n = 60_000
    keys = np.concatenate([
        np.full(n // 3, 4242424),                  # one key with a third of all rows
        rng.integers(1, 50, n // 6),               # a few keys near the threshold
        rng.integers(1_000, 1_000_000, n - n // 3 - n // 6),
    ])
    rng.shuffle(keys)
    df = spark.createDataFrame(pd.DataFrame({"user_id": keys})).repartition(12)
    got = {r.user_id: r.comments_est for r in heavy_hitters(df, "user_id", 0.01, 0.0005).collect()}
    counts = pd.Series(keys).value_counts()
    expected = {int(k): int(v) for k, v in counts.items() if v > 0.01 * n}
    assert got == expected
    assert got[4242424] == n // 3
