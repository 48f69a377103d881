"""As-of join: match each row to the version of its key that was effective at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordered import OrderedGroups, latest
from cardsieve.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    valid_from: str,
) -> DataFrame:
    """Add the columns of the key's latest version with `valid_from` at or before the row's time, or nulls if none.

    `order_by` is the time column of `df` followed by tie-breaker columns. Versions must be unique per key and
    `valid_from`, and a null `valid_from` means that the version has no lower bound. Both sides are unioned into
    one timeline, because a range join would pair every row of a hot key with each of its versions.
    """
    time_column, *tie_breakers = order_by
    value_columns = [name for name in versions.columns if name not in keys]
    changes = versions.select(
        *keys,
        F.col(valid_from).alias(time_column),
        F.struct(*value_columns).alias("_change")
    )
    merged = df.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_row", F.isnull("_change")
    )
    timeline = OrderedGroups.of(
        materialize(merged), keys, [time_column, "_is_row", *tie_breakers]
    )
    return (
        timeline.add(_version=latest("_change"))
        .rows.where("_is_row")
        .select(*df.columns, "_version.*")
    )
