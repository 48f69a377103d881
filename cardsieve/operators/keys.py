"""Per-key row selection and merging. Selection starts on the map side, so a key may have any number of rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, ranked from 1.

    Spark applies the limit in every map task before the shuffle, as long as `n` does not exceed
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(F.col(rank_column) <= n)


def most_frequent(
    counts: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Return each key's non-null mode, weighted by `count_column`, and distinct count. Ties go to the smallest value."""
    totals = (
        counts.where(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.sum(count_column).alias("_total"))
    )
    return totals.groupBy(*keys).agg(
        F.min_by(value_column, F.struct(-F.col("_total"), value_column)).alias(
            value_column
        ),
        F.count("*").alias(f"{value_column}_variants"),
    )


def merge_aggregates(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge two tables of per-key aggregates, taking the maximum of the `maxima` columns and summing the rest."""
    aggregations = [
        (F.max if field.name in maxima else F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in existing.schema
        if field.name not in keys
    ]
    return existing.unionByName(incoming).groupBy(*keys).agg(*aggregations)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    origin: Sequence[str] = (),
    version: Sequence[str] = (),
) -> DataFrame:
    """Merge two tables with one row per key and add an `action` column: "inserted", "updated" or "unchanged".

    An incoming row replaces the whole existing row unless the existing row has a higher `version`. The `origin`
    columns hold lineage metadata, so a change to them alone does not count as an update. Without `version`
    columns, such a row also keeps its original lineage.
    """
    value_columns = [name for name in existing.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")

    def select_fields(row: Column, field_names: Sequence[str]) -> Column:
        return F.struct(*(row[name].alias(name) for name in field_names))

    incoming_structs = incoming.select(*keys, F.struct(*value_columns).alias("_new"))
    joined = existing.select(*keys, F.struct(*value_columns).alias("_old")).join(
        incoming_structs, list(keys), "full"
    )
    compare_columns = [name for name in value_columns if name not in origin]
    is_equal = select_fields(old, compare_columns) == select_fields(
        new, compare_columns
    )
    keep_existing = new.isNull() | (
        select_fields(old, version) > select_fields(new, version)
        if version
        else is_equal
    )
    merged_row = F.when(old.isNotNull() & keep_existing, old).otherwise(new)
    action = (
        F.when(old.isNull(), "inserted")
        .when(keep_existing | is_equal, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(*keys, merged_row.alias("_kept"), action.alias("action"))
    return merged.select(*keys, "_kept.*", "action").select(*existing.columns, "action")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)
