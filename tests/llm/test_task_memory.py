"""Memory that one task of the similarity join takes for its share of the data."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from roadlens.llm import similar_sets


def peak(work: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packed_traits_are_not_copied_again_and_again():
    rng = np.random.default_rng(1)
    codes, keys = rng.integers(0, 1 << 63, 100_000, np.uint64), np.arange(200_000, dtype=np.uint64)
    traits = np.zeros(len(keys), similar_sets._TRAITS)
    traits["label"] = keys
    packed = similar_sets._pack(16, np.tile(codes, 2), keys, traits)
    found = []
    assert peak(lambda: found.extend(similar_sets._unpack(iter([packed])))) < 2.7 * traits.nbytes
    assert len(found[0]) == len(keys) and (found[1] == found[2]["label"]).all()


def test_long_batches_are_hashed_in_small_chunks():
    words = np.random.default_rng(2).integers(0, 1 << 20, (4000, 300)).astype(str)
    texts = pa.RecordBatch.from_arrays([pa.array(map(" ".join, words))], ["text"])
    sent = []

    def emit() -> None:
        for codes, keys in similar_sets._gathered(similar_sets._lower_half(iter([texts]), 5)):
            assert len(codes) == len(keys)
            sent.append(len(codes))

    assert peak(emit) < 12 * texts.nbytes
    grams, _ = similar_sets.shingles(texts.column(0).to_pylist())
    assert sum(sent) == (grams < 1 << 63).sum()
    assert len(sent) > 1 and min(sent[:-1]) >= 1 << 18
