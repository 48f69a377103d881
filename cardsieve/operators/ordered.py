"""Skew-resistant window functions over groups of any size.

`Window.partitionBy(account)` sends a whole account to one task, which fails when a fleet card holds a third
of all transactions. This module range-partitions each large group into slices that are windowed separately. A
one-row summary of each slice then propagates the running values across slice boundaries. The results match a
regular window, and the rows are still shuffled only once.

    timeline = OrderedGroups.of(transactions, ["account_number"], ["transaction_datetime", "tran_number"])
    timeline.add(before=lag_struct("merchant_state"), spent=running_sum("transaction_amount")).rows
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.sources.scratch import materialize

# Slices are sized so that each core gets several, within these limits. The config key overrides the minimum.
SLICE_ROWS_SETTING = "spark.cardsieve.minSliceRows"
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000
SLICES_PER_CORE = 8

# On very large inputs, slices grow further to cap the number of boundaries at roughly this value. That bounds
# the size of the sample and both broadcasts.
MAX_SLICE_BOUNDARIES = 65_536
SAMPLED_ROWS_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over an ordered group: the running sum of `value` or its nearest non-null occurrence."""

    value: Column
    summed: bool = False
    includes_own_row: bool = True
    looks_ahead: bool = False

    def over(
        self, partition_by: Sequence[str | Column], order_by: Sequence[str]
    ) -> Column:
        """Return the measure as a regular window expression."""
        aggregate = (
            F.sum(self.value) if self.summed else F.last(self.value, ignorenulls=True)
        )
        return aggregate.over(self._frame(partition_by, order_by))

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression for the value that a slice carries over to the next one."""
        if self.summed:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def combine(self, slice_value: Column, carryover: Column) -> Column:
        """Combine the value within a row's slice with the carryover from other slices."""
        return (
            F.coalesce(slice_value + carryover, slice_value, carryover)
            if self.summed
            else F.coalesce(slice_value, carryover)
        )

    def _frame(
        self, partition_by: Sequence[str | Column], order_by: Sequence[str]
    ) -> WindowSpec:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_own_row else -1
        )


def running_sum(value: str | Column) -> WindowMeasure:
    """Sum `value` over the current row and all preceding rows."""
    return WindowMeasure(_to_column(value), summed=True)


def reverse_running_sum(value: str | Column) -> WindowMeasure:
    """Sum `value` over the current row and all following rows."""
    return WindowMeasure(_to_column(value), summed=True, looks_ahead=True)


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Count rows up to and including the current row, optionally only those matching `condition`."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def latest(value: str | Column) -> WindowMeasure:
    """Take the last non-null value at or before the current row (forward fill)."""
    return WindowMeasure(_to_column(value))


def next_non_null(value: str | Column) -> WindowMeasure:
    """Take the first non-null value at or after the current row (backward fill)."""
    return WindowMeasure(_to_column(value), looks_ahead=True)


def lag_struct(*columns: str | Column) -> WindowMeasure:
    """Take the previous row's `columns` as a struct; null in a group's first row."""
    return WindowMeasure(F.struct(*columns), includes_own_row=False)


def lead_struct(*columns: str | Column) -> WindowMeasure:
    """Take the next row's `columns` as a struct; null in a group's last row."""
    return WindowMeasure(F.struct(*columns), includes_own_row=False, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with grouping keys and a sort order, to which window measures can be added."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _is_cut: bool
    # Returns the same rows with their slice summaries materialized, so chained calls do not double the query plan.
    _settled: Callable[[], DataFrame]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Group `df` by `keys`, or treat it as a single group if `keys` is empty.

        `order_by` is ascending with nulls first, and should be unique within a group. Like range partitioning,
        this eagerly scans `df` to choose slice boundaries, so materialize expensive input first.
        """
        if not keys:
            df, keys = df.withColumn("_group", F.lit(0)), ["_group"]
        keys, order_by = list(keys), list(order_by)
        boundaries, max_boundaries = _find_slice_boundaries(df, keys, order_by)
        if not max_boundaries:
            return cls(df, keys, order_by, False, lambda: df)
        sliced = _with_slice_ids(
            _join_slice_table(df, boundaries, keys), order_by, max_boundaries
        )
        return cls(sliced, keys, order_by, True, lambda: sliced)

    @property
    def rows(self) -> DataFrame:
        """The rows with all measures added so far."""
        return self._rows.drop("_group", "_slice", "_in_cut_group")

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Later measures see only the remaining rows and need no extra shuffle."""
        return replace(
            self,
            _rows=self._rows.where(condition),
            _settled=lambda: self._settled().where(condition),
        )

    def add(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure. Call again for measures that depend on these columns.

        Each call rescans the rows of sliced groups to compute their slice summaries.
        """
        # Partitioning by `_in_cut_group` lets Spark push the filter in `_carried` below earlier windows.
        partition_by = (
            [*self._keys, "_in_cut_group", "_slice"] if self._is_cut else self._keys
        )
        source = self._settled()
        windowed = source.withColumns(
            {name: m.over(partition_by, self._order) for name, m in measures.items()}
        )
        if not self._is_cut:
            return replace(self, _rows=windowed, _settled=lambda: windowed)
        carryover = self._carried(source, measures)
        combined = {
            name: m.combine(F.col(name), F.col("_carried")[name]).cast(
                windowed.schema[name].dataType
            )
            for name, m in measures.items()
        }

        def apply_carryover(summaries: DataFrame) -> DataFrame:
            return (
                _join_slice_table(windowed, summaries, [*self._keys, "_slice"])
                .withColumns(combined)
                .drop("_carried")
            )

        return replace(
            self,
            _rows=apply_carryover(carryover),
            _settled=cache(lambda: apply_carryover(materialize(carryover))),
        )

    def _carried(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the values carried over into each slice from the other slices of its group."""
        summaries = (
            df.where("_in_cut_group")
            .groupBy(*self._keys, "_slice")
            .agg(*(m.summary(self._order).alias(name) for name, m in measures.items()))
        )
        carryover_columns = [
            replace(m, value=F.col(name), includes_own_row=False)
            .over(self._keys, ["_slice"])
            .alias(name)
            for name, m in measures.items()
        ]
        return summaries.select(
            *self._keys, "_slice", F.struct(*carryover_columns).alias("_carried")
        )


def with_rank(
    df: DataFrame, rank_column: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a global row number from 1, ordered by `order_by` ascending. Negate a numeric column to rank descending."""
    sort_columns = {
        f"_order_{index}": _to_column(value) for index, value in enumerate(order_by)
    }
    ranked = OrderedGroups.of(df.withColumns(sort_columns), [], list(sort_columns)).add(
        **{rank_column: running_count()}
    )
    return ranked.rows.drop(*sort_columns)


def _find_slice_boundaries(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each large group, and the maximum boundary count per group.

    Sampling only affects slice balance; any boundaries give the same results. They are collected here so that
    a retried task assigns each row to the same slice.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    step = min(SAMPLED_ROWS_PER_SLICE, min_rows)
    # A single pass draws a sample dense enough for the smallest slices. Its size also estimates the total row count.
    sample = (
        df.select(*keys, F.struct(*order_by).alias("_cut"))
        .sample(step / min_rows, seed=0)
        .persist()
    )
    try:
        estimated_rows = sample.count() * min_rows / step
        target_rows = min(
            estimated_rows / (SLICES_PER_CORE * spark.sparkContext.defaultParallelism),
            MAX_SLICE_ROWS,
        )
        slice_rows = max(target_rows, min_rows, estimated_rows / MAX_SLICE_BOUNDARIES)
        if estimated_rows <= slice_rows:
            return None, 0
        boundaries = (
            sample.sample(min_rows / slice_rows, seed=1)
            .withColumn(
                "_place", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
            )
            .where(F.col("_place") % step == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )
        collected = boundaries.toArrow()
    finally:
        sample.unpersist()
    if not collected.num_rows:
        return None, 0
    return spark.createDataFrame(collected, boundaries.schema), max(
        map(len, collected["_cuts"])
    )


def _with_slice_ids(
    df: DataFrame, order_by: list[str], max_boundaries: int
) -> DataFrame:
    """Replace `_cuts` with a slice ID: the number of boundaries at or before the row, found by binary search."""
    df = df.withColumns(
        {"_slice": F.lit(0), "_in_cut_group": F.col("_cuts").isNotNull()}
    )
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reaches_boundary = F.get("_cuts", F.col("_slice") + (step - 1)) <= F.struct(
            *order_by
        )
        df = df.withColumn(
            "_slice", F.col("_slice") + F.when(reaches_boundary, step).otherwise(0)
        )
    return df.drop("_cuts")


def _join_slice_table(df: DataFrame, slice_df: DataFrame, keys: list[str]) -> DataFrame:
    """Broadcast and left-join a table with at most two rows per boundary. Null keys match, as they do in a window."""
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(name)) for key, name in key_aliases.items()),
    )
    return df.join(
        F.broadcast(slice_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())


def _to_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value
