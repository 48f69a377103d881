"""Exact detection of values strictly more than a given number of standard deviations from the mean.

Use `with_band` when many values share a baseline, and `filter_outliers` when the baseline differs per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.moments import CentredMoments, Factor, Moments, as_ratio
from cardsieve.operators.projections import with_columns_once


def with_band(moments_df: DataFrame, factor: Factor) -> DataFrame:
    """Add `CENTRED_COLUMNS` and the inclusive integer bounds `band_low` and `band_high`.

    The bounds are the outermost integers within `factor` standard deviations, so testing a value takes only two
    integer comparisons. Each bound is estimated in floating point, rounded to the nearest integer, and moved
    inward by one if the exact test excludes it.
    """
    ratio = as_ratio(factor)
    stats = Moments.in_row()
    centred = CentredMoments.in_row()
    numerator, denominator = map(F.lit, ratio.as_integer_ratio())
    low, high = F.col("band_low"), F.col("band_high")
    mean = stats.mean()
    margin = centred.deviation() * float(ratio)
    rounded_bounds = {
        "band_low": F.rint(mean - margin).cast("long"),
        "band_high": F.rint(mean + margin).cast("long"),
    }
    too_low = ~stats.has_mean_below(low) & centred.excludes(low, numerator, denominator)
    too_high = stats.has_mean_below(high) & centred.excludes(
        high, numerator, denominator
    )
    return with_columns_once(
        moments_df.withColumns(stats.centred().columns()).withColumns(rounded_bounds),
        {
            "band_low": low + too_low.cast("long"),
            "band_high": high - too_high.cast("long"),
        },
    )


def filter_outliers(
    df: DataFrame,
    value: Column,
    moments: Moments,
    factor: Factor | tuple[Column, Column],
) -> DataFrame:
    """Return rows whose `value` is an outlier relative to `moments`, with the moments added as `MOMENT_COLUMNS`.

    Pass a per-row `factor` as a (numerator, denominator) pair of columns.
    """
    numerator, denominator = (
        factor
        if isinstance(factor, tuple)
        else map(F.lit, as_ratio(factor).as_integer_ratio())
    )
    candidates = df.where(
        moments.may_exclude(value, numerator, denominator)
    ).withColumns({"_value": value, **moments.columns()})
    centred = with_columns_once(candidates, Moments.in_row().centred().columns())
    return centred.where(
        CentredMoments.in_row().excludes(F.col("_value"), numerator, denominator)
    ).drop("_value")
