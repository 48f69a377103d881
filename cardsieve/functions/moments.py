"""Exact means, population standard deviations and outlier tests for integer values such as cents.

A set of values is summarized by its count, sum and sum of squares. These can be added and subtracted, so
they support map-side aggregation, incremental merges and sliding windows, all without rounding.

Exactness matters because ties are common: given four equal debits and a different fifth, the fifth lies exactly
two standard deviations from the mean, and floating-point arithmetic would flag it about one time in ten.
"""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

Factor = int | float | str | Decimal | Fraction

MOMENT_COLUMNS = ["value_count", "value_sum", "value_squares"]
CENTRED_COLUMNS = ["value_count", "centre", "centred_sum", "centred_squares"]

_WIDE_DECIMAL = "decimal(38,0)"
_MAX_FACTOR_TERM = 10_000

# A long can hold the sum of more than a trillion limbs of this width without overflow.
_LIMB_BITS = 23

# A thousand times the relative rounding error of a few double-precision operations.
_ROUNDING_MARGIN = 1e-12


def as_ratio(factor: Factor) -> Fraction:
    """Convert a standard deviation multiplier to an exact fraction via its string form, so 2.1 becomes 21/10."""
    ratio = Fraction(str(factor))
    if ratio < 0 or max(ratio.numerator, ratio.denominator) > _MAX_FACTOR_TERM:
        raise ValueError(
            f"the factor must not be negative and may have four digits at most, unlike {factor}"
        )
    return ratio


def moment_terms(value: Column) -> dict[str, Column]:
    """Return one value's contribution to each of `MOMENT_COLUMNS`. Nulls contribute nothing."""
    as_decimal = value.cast("decimal(18,0)")
    return dict(
        zip(
            MOMENT_COLUMNS,
            [value.isNotNull().cast("long"), as_decimal, as_decimal * as_decimal],
            strict=True,
        )
    )


def aggregate_moments(value: Column) -> list[Column]:
    """Return aggregate expressions that compute `MOMENT_COLUMNS` for integers of up to ten digits.

    Spark sums longs much faster than wide decimals, so the values and their squares are split into narrow
    limbs, as in multi-precision arithmetic. The limbs are summed separately and recombined once per group.
    """
    high, low = _split_limbs(value)
    carry, square_low = _split_limbs(low * low)
    carry, square_middle = _split_limbs(carry + high * low * 2)
    total = _sum_limbs(low, high).cast("decimal(28,0)")
    squares = _sum_limbs(square_low, square_middle, carry + high * high)
    return [
        expr.alias(name)
        for name, expr in Moments(F.count(value), total, squares).columns().items()
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that merge partial aggregates of `MOMENT_COLUMNS`."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of a set of integers. Statistics are null for an empty set."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def in_row(cls) -> Self:
        """Create an instance from a row's `MOMENT_COLUMNS`."""
        return cls(*map(F.col, MOMENT_COLUMNS))

    def columns(self) -> dict[str, Column]:
        """Map each name in `MOMENT_COLUMNS` to its expression."""
        return dict(
            zip(MOMENT_COLUMNS, [self.count, self.total, self.squares], strict=True)
        )

    def without(self, value: Column) -> Self:
        """Return the leave-one-out moments that exclude `value`. A null leaves them unchanged."""
        count, total, squares = (
            F.coalesce(term, F.lit(0)) for term in moment_terms(value).values()
        )
        return type(self)(
            self.count - count, self.total - total, self.squares - squares
        )

    def mean(self) -> Column:
        """Return the mean as a double."""
        return F.try_divide(self.total.cast("double"), self.count)

    def deviation(self) -> Column:
        """Return the population standard deviation as a double; exactly 0 if all values are equal."""
        return self.centred().deviation()

    def has_mean_below(self, value: Column) -> Column:
        """Check whether the mean is strictly less than `value`."""
        return self.total < self.count.cast(_WIDE_DECIMAL) * value

    def may_exclude(self, value: Column, p: Column, q: Column) -> Column:
        """Cheaply approximate `CentredMoments.excludes` in doubles, allowing false positives but no false negatives."""
        factor_squared = (p * p) / (q * q)
        x, mean = value.cast("double"), self.mean()
        mean_square = F.try_divide(self.squares.cast("double"), self.count)
        tolerance = (F.pow(x, 2) + mean_square) * (
            (factor_squared + 1) * _ROUNDING_MARGIN
        )
        return (
            F.pow(x - mean, 2) + tolerance
            >= (mean_square - F.pow(mean, 2)) * factor_squared
        )

    def centred(self) -> "CentredMoments":
        """Return the moments centred on the rounded mean."""
        centre = F.rint(self.mean()).cast("long")
        centred_sum = self.total - self.count.cast(_WIDE_DECIMAL) * centre
        return CentredMoments(
            self.count,
            centre,
            centred_sum,
            self.squares - (self.total + centred_sum) * centre,
        )


@dataclass(frozen=True)
class CentredMoments:
    """The count and rounded mean (the centre), plus the sum and sum of squares of the offsets from that centre.

    Centring keeps the sums as small as the spread allows, so large amounts cause no precision loss in doubles.
    """

    count: Column
    centre: Column
    total: Column
    squares: Column

    @classmethod
    def in_row(cls) -> Self:
        """Create an instance from a row's `CENTRED_COLUMNS`."""
        return cls(*map(F.col, CENTRED_COLUMNS))

    def columns(self) -> dict[str, Column]:
        """Map each name in `CENTRED_COLUMNS` to its expression."""
        return dict(
            zip(
                CENTRED_COLUMNS,
                [self.count, self.centre, self.total, self.squares],
                strict=True,
            )
        )

    def deviation(self) -> Column:
        """Return the population standard deviation as a double; exactly 0 if all values are equal."""
        return F.sqrt(
            self.squares.cast("double") / self.count - F.pow(self._mean_distance(), 2)
        )

    def deviations_to(self, value: Column) -> Column:
        """Return the z-score of `value`, or null if the standard deviation is 0."""
        return F.try_divide(
            value - self.centre - self._mean_distance(), self.deviation()
        )

    def excludes(self, value: Column, p: Column, q: Column) -> Column:
        """Check in integer arithmetic whether `value` is strictly more than p/q standard deviations from the mean.

        Given the count n, the value's offset d from the centre, the sum r and the sum of squares s, the test is
        q^2 * (n*d - r)^2 > p^2 * (n*s - r^2). It is rearranged to n * slack < (p^2 + q^2) * r^2, with the slack
        clamped to the range in which it can affect the result, so no term grows faster than n times a squared
        value. A precision of 38 digits is therefore enough even for an account with 10^12 extreme amounts.
        """
        count = self.count.cast(_WIDE_DECIMAL)
        offset = value - self.centre
        p2 = p * p
        q2 = q * q
        slack = self.squares * p2 - (count * offset - self.total * 2) * offset * q2
        clamped_slack = F.greatest(F.least(slack, count * (p2 + q2)), F.lit(-1))
        return count * clamped_slack < self.total * self.total * (p2 + q2)

    def _mean_distance(self) -> Column:
        return self.total.cast("double") / self.count


def _split_limbs(value: Column) -> tuple[Column, Column]:
    """Split `value` into high and low limbs: the quotient and remainder of division by `2**_LIMB_BITS`."""
    return F.shiftright(value, _LIMB_BITS), value.bitwiseAND(2**_LIMB_BITS - 1)


def _sum_limbs(*limbs: Column) -> Column:
    """Return an aggregate expression that sums integers given as limbs, least significant first."""
    return sum(
        F.sum(limb).cast(_WIDE_DECIMAL) * 2 ** (_LIMB_BITS * index)
        for index, limb in enumerate(limbs)
    )
