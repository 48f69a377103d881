"""Read text files with their original line numbers, even when a file is split across tasks.

A scan only gives a line's position within its input split. The scanned lines are materialized once, then joined
to a table of per-split offsets derived from the number of lines preceding each split.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardsieve.sources import files
from cardsieve.sources.scratch import materialize

_SPLIT_KEY = ["file_path", "split_start"]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read every `line` of the files under `path`, with its `file_path` and `split_start`.

    LF is the only line separator, so a trailing CR is preserved.
    """
    patterns = (
        files.literal(path) if isinstance(path, str) else [*map(files.literal, path)]
    )
    df = (
        reader.format("text")
        .schema("line string")
        .options(lineSep="\n", recursiveFileLookup=True)
        .load(patterns)
    )
    return df.select(
        "line",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def number_lines(
    raw_lines: DataFrame, locate_splits: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `line_number` to the output of `scan_lines`.

    `raw_lines` may have extra columns, but must not have been filtered, reordered or repartitioned.

    `locate_splits` receives one row per split, with `file_path`, `split_start` and `line_count`. It must add
    `first_line`, the number of the split's first line. Any other columns it adds are joined to the split's lines.
    """
    lines = materialize(
        raw_lines.withColumn("scan_position", F.monotonically_increasing_id())
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("line_count"), F.min("scan_position").alias("scan_start")
    )
    offset = F.col("first_line") - F.col("scan_start")
    offsets = materialize(
        locate_splits(splits)
        .withColumn("offset", offset)
        .drop("line_count", "first_line", "scan_start")
    )
    return (
        lines.join(offsets, _SPLIT_KEY)
        .withColumn("line_number", F.col("scan_position") + F.col("offset"))
        .drop(*_SPLIT_KEY, "scan_position", "offset")
    )


def lines_before(window: WindowSpec) -> Column:
    """Return the total line count of the preceding splits in `window`, for use in a `locate_splits` callback."""
    return F.sum("line_count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("line_count")
