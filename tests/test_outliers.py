"""Tests for outlier detection, checked against Python's arbitrary-precision integers."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.functions.moments import Moments, as_ratio, aggregate_moments
from cardsieve.operators.outliers import filter_outliers, with_band
from tests.support import create_df, values

MAX_AMOUNT = 10**10 - 1
SCHEMA = "id int, value long, value_count long, value_sum decimal(38,0), value_squares decimal(38,0)"

amounts = st.sampled_from(
    [0, 1, 1000, MAX_AMOUNT, MAX_AMOUNT - 1, -MAX_AMOUNT]
) | st.integers(-MAX_AMOUNT, MAX_AMOUNT)
histograms = st.dictionaries(
    amounts,
    st.sampled_from([1, 2, 4, 9, 10**6, 10**11, 4 * 10**11]),
    min_size=1,
    max_size=3,
)
factors = st.sampled_from(["0", "1/2", "1", "1.5", "2", "3", "2.33"])


def compute_power_sums(histogram: dict[int, int]) -> tuple[int, ...]:
    return tuple(
        sum(frequency * value**power for value, frequency in histogram.items())
        for power in range(3)
    )


def is_outlier(value: int, histogram: dict[int, int], factor: str) -> bool:
    count, total, sum_squares = compute_power_sums(histogram)
    return (count * value - total) ** 2 > Fraction(factor) ** 2 * (
        count * sum_squares - total**2
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(histograms, min_size=20, max_size=40), factors)
def test_band_and_outlier_filter_are_exact_for_up_to_a_trillion_extreme_amounts(
    spark, distributions, factor
):
    distributions = [
        *distributions,
        {MAX_AMOUNT: 8 * 10**11, -MAX_AMOUNT: 2 * 10**11},
        {MAX_AMOUNT: 4, MAX_AMOUNT - 1: 1},
    ]
    moments_df = create_df(
        spark,
        SCHEMA,
        [
            (index, 0, *compute_power_sums(histogram))
            for index, histogram in enumerate(distributions)
        ],
    )
    cases = []
    for band in with_band(moments_df, factor).collect():
        for value in (
            band.band_low - 1,
            band.band_low,
            band.band_high,
            band.band_high + 1,
            *distributions[band.id],
        ):
            assert is_outlier(value, distributions[band.id], factor) != (
                band.band_low <= value <= band.band_high
            )
            cases.append((value, distributions[band.id]))

    cases_df = create_df(
        spark,
        SCHEMA,
        [
            (index, value, *compute_power_sums(histogram))
            for index, (value, histogram) in enumerate(cases)
        ],
    )
    expected = [index for index, case in enumerate(cases) if is_outlier(*case, factor)]
    assert (
        values(
            filter_outliers(cases_df, F.col("value"), Moments.in_row(), factor), "id"
        )
        == expected
    )


def test_standard_deviation_retains_precision_near_max_amount(spark):
    distributions = [
        {MAX_AMOUNT: 10**11},
        {MAX_AMOUNT: 4, MAX_AMOUNT - 1: 1},
        {MAX_AMOUNT: 10**11, MAX_AMOUNT - 1: 1},
    ]
    moments_df = create_df(
        spark,
        SCHEMA,
        [
            (index, 0, *compute_power_sums(histogram))
            for index, histogram in enumerate(distributions)
        ],
    )
    for index, stddev in moments_df.select(
        "id", Moments.in_row().deviation()
    ).collect():
        count, total, sum_squares = compute_power_sums(distributions[index])
        assert math.isclose(
            stddev, math.sqrt(count * sum_squares - total**2) / count, rel_tol=1e-12
        )


def test_empty_baseline_yields_no_outliers(spark):
    moments_df = create_df(spark, SCHEMA, [(1, 5, 0, 0, 0), (2, 5, 0, None, None)])
    assert filter_outliers(moments_df, F.col("value"), Moments.in_row(), 2).isEmpty()
    assert values(with_band(moments_df, 2), "band_high") == [None, None]


def test_as_ratio_parses_decimals_exactly_and_rejects_invalid_factors():
    assert as_ratio(2.1) == Fraction(21, 10)
    for invalid_factor in (-1, math.pi):
        with pytest.raises(ValueError, match="factor"):
            as_ratio(invalid_factor)


def test_moments_are_exact_for_extreme_negative_and_null_values(spark):
    boundary_values = [0, 1, 2**23 - 1, 2**23, 2**33 + 2**22, 10**10 - 1]
    groups = [[sign * value] * 3 for value in boundary_values for sign in (1, -1)] + [
        [*boundary_values, -(10**10 - 1), -7] * 50
    ]
    rows = [
        (key, value)
        for key, group_values in enumerate(groups)
        for value in [*group_values, None]
    ]
    moments_df = (
        create_df(spark, "key int, value long", rows)
        .groupBy("key")
        .agg(*aggregate_moments(F.col("value")))
    )
    assert values(moments_df) == [
        (
            key,
            len(group_values),
            sum(group_values),
            sum(value**2 for value in group_values),
        )
        for key, group_values in enumerate(groups)
    ]
