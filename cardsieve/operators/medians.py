"""Exact medians that, unlike Spark's `median`, never hold all of a group's values in one buffer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordered import (
    OrderedGroups,
    reverse_running_sum,
    running_count,
)


def doubled_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    tie_breaker: str,
    output_column: str,
) -> DataFrame:
    """Return twice the median per key, so the result stays an integer. `tie_breaker` must be unique within a key."""
    ranked = OrderedGroups.of(df, keys, [value_column, tie_breaker]).add(
        _up_to=running_count(), _onward=reverse_running_sum(F.lit(1))
    )
    middle_rows = ranked.rows.where(F.abs(F.col("_up_to") - F.col("_onward")) <= 1)
    return middle_rows.groupBy(*keys).agg(
        (F.min(value_column) + F.max(value_column)).alias(output_column)
    )
