"""Test collapsing values that fall outside the brackets of multiple quantiles."""

import math

import pytest

from riskloom.operators import quantiles
from tests.support import make_df, physical_plan


@pytest.mark.parametrize("count", [1, 3, 32])
def test_bracket_lookup_uses_binary_search(spark, count):
    brackets = [
        [(4.0 * step, 4.0 * step + 1) for step in range(count)],
        [(2.0, 2.0)] * count,
    ]
    values = [
        (index, step / 2) for index in (0, 1) for step in range(-2, 8 * count + 2)
    ] + [(0, math.inf)]

    def collapse_value(index: int, value: float) -> float:
        upper_bounds = [
            math.nextafter(high, math.inf)
            for low, high in brackets[index]
            if low <= value
        ]
        return (
            min(value, upper_bounds[-1])
            if upper_bounds
            else math.nextafter(brackets[index][0][0], -math.inf)
        )

    collapsed_df = quantiles._collapse_outside_brackets(
        make_df(spark, "index int, value double", values).repartition(2), brackets
    )
    assert physical_plan(collapsed_df).count(">=") <= 2 * count.bit_length()
    assert sorted(map(tuple, collapsed_df.collect())) == sorted(
        (index, collapse_value(index, value)) for index, value in values
    )
