"""Tests for parity bitmap lower bounds, checked against exact symmetric difference sizes."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.arrays import mix64
from almoner.llm.parities import min_symmetric_differences, parity_bitmap

INTEGER_SET_LISTS = st.lists(
    st.builds(range, st.integers(0, 50), st.integers(0, 400), st.integers(1, 3)).map(
        set
    ),
    max_size=5,
)


def build_parity_bitmap(elements):
    return parity_bitmap(mix64(np.array(list(elements), np.uint64)))


@settings(max_examples=200, deadline=None, database=None)
@given(left=INTEGER_SET_LISTS, right=INTEGER_SET_LISTS)
def test_lower_bound_never_exceeds_symmetric_difference(left, right):
    bounds = min_symmetric_differences(
        [build_parity_bitmap(elements) for elements in left],
        [build_parity_bitmap(elements) for elements in right],
    )
    assert bounds.shape == (len(left), len(right))
    for (row, column), bound in np.ndenumerate(bounds):
        difference_size = len(left[row] ^ right[column])
        assert 0 <= bound <= difference_size and bound % 2 == difference_size % 2


@pytest.mark.parametrize("size", [1000, 1025, 20_000])
def test_lower_bound_is_tight_for_similar_sets_even_if_bitmap_lengths_differ(size):
    left = set(range(size))
    right = set(range(size // 10, size + size // 20))
    assert min_symmetric_differences(
        [build_parity_bitmap(left)], [build_parity_bitmap(right)]
    ).item() > 0.9 * len(left ^ right)


def test_bitmap_length_is_bounded():
    assert [
        len(build_parity_bitmap(range(size))) for size in (0, 1, 256, 257, 10**6)
    ] == [16, 16, 128, 256, 16_384]
