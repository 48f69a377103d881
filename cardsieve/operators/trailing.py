"""Rolling sums over a trailing time window.

Spark recomputes a sliding range frame for every row, which takes quadratic time on a high-volume account.
Here each row is added to a running sum at its timestamp and subtracted when it expires, so one sort suffices.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordered import OrderedGroups, running_sum, next_non_null

_ENTERS, _READS, _LEAVES = 1, 0, -1


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    duration: timedelta,
    sums: Mapping[str, Column],
    *,
    closed: Literal["start", "end"] = "start",
    counted: Column | None = None,
    tested: Column | None = None,
    earliest: str | None = None,
) -> DataFrame:
    """Return rows matching `tested`, each with `sums` over its group's `counted` rows in the trailing `duration`.

    `order_by` is a non-null time column followed by tie-breaker columns. For a row at time t, the window is
    [t - duration, t) if `closed` is "start" and (t - duration, t] if it is "end". An empty window sums to 0.
    `earliest` names an optional output column for the time of the first counted row in the window.
    """
    time_column, *tie_breakers = order_by
    counted, tested = (
        F.lit(True) if condition is None else condition
        for condition in (counted, tested)
    )
    sign = F.col("_sign")
    events = (
        df.where(counted | tested)
        .withColumn("_sign", F.explode(F.lit([_ENTERS, _READS, _LEAVES])))
        .where(F.when(sign == _READS, tested).otherwise(counted))
        .withColumn(
            "_at",
            F.when(sign == _LEAVES, F.col(time_column) + F.lit(duration)).otherwise(
                F.col(time_column)
            ),
        )
        .withColumn(
            "_goes_last", (sign != _READS) if closed == "start" else (sign == _READS)
        )
    )
    measures = {
        name: running_sum(F.coalesce(value, F.lit(0)) * sign)
        for name, value in sums.items()
    }
    if earliest:
        measures[earliest] = next_non_null(F.when(sign == _LEAVES, F.col(time_column)))
    timeline = OrderedGroups.of(events, keys, ["_at", "_goes_last", *tie_breakers]).add(
        **measures
    )
    result = timeline.rows.where(sign == _READS).drop("_sign", "_at", "_goes_last")
    if earliest:
        earliest_time = F.col(earliest)
        is_in_window = (
            (earliest_time < F.col(time_column))
            if closed == "start"
            else (earliest_time <= F.col(time_column))
        )
        result = result.withColumn(earliest, F.when(is_in_window, earliest_time))
    return result
