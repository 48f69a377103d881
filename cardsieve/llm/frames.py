"""DataFrame transformations shared by several operators, implemented with built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.session import shuffle_partitions
from cardsieve.sources.scratch import materialize

_MATERIALIZE_CONF = {
    # Spark otherwise keeps shuffle files until garbage collection, and each can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because both the JVM and the Python worker hold several batches off-heap at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared scratch directory in small batches and clean up its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the given working `columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing columns of the same name."""
    df = pack_rows(df, fields=struct).select("row", "fields.*")
    return unpack_rows(df, *df.columns[1:])


def hash_range_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to an equal-width range bucket, with a few buckets per shuffle partition."""
    return F.shiftright(hash_col, 62 - shuffle_partitions(spark).bit_length())


def with_offsets(
    df: DataFrame,
    output_col: str,
    *,
    groups: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    size: Column
) -> DataFrame:
    """Add the exclusive prefix sum of `size` within each group as `output_col`. The `groups` keys must not be null.

    `chunk` must be non-decreasing when sorted by `order`. To handle arbitrarily skewed groups, each chunk is its own
    window partition and is then offset by the totals of the preceding chunks. This scans `df` twice.
    """
    df = df.withColumn("_chunk", chunk)
    preceding_rows = (Window.unboundedPreceding, -1)
    chunk_offset = F.sum("_total").over(
        Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(*preceding_rows)
    )
    local_offset = F.sum(size).over(
        Window.partitionBy(*groups, "_chunk")
        .orderBy(*order)
        .rowsBetween(*preceding_rows)
    )
    chunk_totals = df.groupBy(*groups, "_chunk").agg(F.sum(size).alias("_total"))
    offsets_by_chunk = chunk_totals.select(
        *groups, "_chunk", chunk_offset.alias("_carried")
    )
    joined = df.withColumn(output_col, local_offset).join(
        offsets_by_chunk, [*groups, "_chunk"]
    )
    return joined.withColumn(
        output_col, F.zeroifnull(output_col) + F.zeroifnull("_carried")
    ).drop("_chunk", "_carried")
