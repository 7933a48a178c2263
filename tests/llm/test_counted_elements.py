"""What travels to count the elements that sets share."""

from __future__ import annotations

import numpy as np

from roadlens.llm import similar_sets


def test_elements_travel_in_ten_bytes_and_are_counted_exactly(spark):
    keys = np.array([3, 1 << 63 | 7, 1 << 50 | 9], np.uint64)
    codes = np.random.default_rng(3).integers(0, 1 << 63, 90, np.uint64)
    # the first two sets have 60 elements each, 30 of them in common; the third has the other 30 of the second twice
    owner = np.repeat(keys[[0, 0, 1, 1, 2, 2]], 30)
    batch = similar_sets._pack_elements(8, np.concatenate([codes[:60], codes[30:], codes[60:], codes[60:]]), owner)
    sent = sum(len(x) for name in ("codes", "keys", "traits") for x in batch.column(name).to_pylist())
    assert sent == 10 * len(owner)
    rows = spark.createDataFrame(batch.to_pandas(), similar_sets._PACKED)
    got = {r.short_key: r.shared for r in similar_sets._shared_elements(rows).collect()}
    assert got == {3: 30, 7: 60, 9: 30}
