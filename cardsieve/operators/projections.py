"""Projections that prevent the optimizer from duplicating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating them in downstream filters and joins.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference. That repeats
    the work, and can grow the generated method beyond the JVM's compilation limit. Spark cannot push a filter
    on generated columns below their generator, so the columns are passed through one that emits a single row.
    """
    computed = df.withColumns(dict(columns))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return computed.select(*passthrough_columns, F.inline(F.array(F.struct(*columns))))
