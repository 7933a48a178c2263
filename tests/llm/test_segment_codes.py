"""Codes by which similar sets meet; the sets are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from roadlens.llm.similar_sets import _least_codes, segment_codes


@pytest.mark.parametrize("size", [1, 2, 3, 4, 8, 15, 40, 100, 146, 300, 2000])
def test_sets_that_are_just_similar_enough_meet_under_their_smallest_codes(size):
    draw = np.random.default_rng(size)
    for _ in range(60):
        dropped = int(draw.integers(0, size // 4 + 1))
        added = int((size - dropped) / 0.75 - size + 1e-9)
        elements = draw.integers(0, 1 << 63, size + added, np.uint64)
        one, other = np.sort(elements[:size]), np.sort(elements[dropped:])
        codes, owner, above = segment_codes(np.concatenate([one, other]), np.array([len(one), len(other)]), 0.25)
        assert len(np.intersect1d(codes[owner == 0], codes[owner == 1]))
        least = _least_codes(codes, owner, above)
        for at in range(0, len(codes), 11):
            same = np.sort(codes[(owner == owner[at]) & (above == above[at])])[:4]
            assert list(least[at]) == [*same, *[np.iinfo(np.uint64).max] * (4 - len(same))]


def test_no_sets_have_no_codes():
    codes, owner, above = segment_codes(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0.25)
    assert len(codes) == len(owner) == len(above) == len(_least_codes(codes, owner, above)) == 0
