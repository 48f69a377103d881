"""Fixed-width text reports.

A report is a directory of part files ordered by name, so `cat part-*` or `hadoop fs -getmerge` produces a single
file. Appended rows are stored in numbered subdirectories.

Output is written to a sibling staging directory and moved into place only once complete. A replaced report is
archived in the sibling `_replaced` directory.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.sources import files
from cardsieve.sources.lines import lines_before, number_lines, scan_lines

CELL_WIDTH = 30
NULL_CELL = "NULL"

ReportMode = Literal["replace", "append"]

_REPORT_FILE_PREFIXES = ("part-", "appended-", "_", ".")


def fixed_width_line(cells: Sequence[Column], width: int = CELL_WIDTH) -> Column:
    """Concatenate cells, each right-padded to `width` characters without truncation and followed by a space.

    Line feeds within a cell are replaced with spaces to keep each row on one line.
    """
    texts = (
        F.coalesce(
            F.replace(cell.cast("string"), F.lit("\n"), F.lit(" ")), F.lit(NULL_CELL)
        )
        for cell in cells
    )
    return F.concat(
        *(
            F.rpad(text, F.greatest(F.length(text), F.lit(width)) + 1, " ")
            for text in texts
        )
    )


def write_report(
    df: DataFrame,
    path: str,
    headers: Sequence[str] | None = None,
    mode: ReportMode = "replace",
    width: int = CELL_WIDTH,
) -> None:
    """Write `df` in its current row order below a line of `headers`, which default to the column names.

    In "append" mode, rows are added to an existing report without repeating the header. A failed write
    leaves the existing report unchanged.
    """
    spark, headers = df.sparkSession, headers or df.columns
    if mode not in ("replace", "append"):
        raise ValueError(f"the mode must be 'replace' or 'append', not {mode!r}")
    if len(headers) != len(df.columns):
        raise ValueError(f"{len(headers)} titles do not fit {len(df.columns)} columns")
    existing_names = files.find(spark, path, "*")
    if not all(name.startswith(_REPORT_FILE_PREFIXES) for name in existing_names):
        raise FileExistsError(f"{path} holds files that belong to no report")

    cell_cols = [f"cell_{index}" for index in range(len(headers))]
    lines = df.toDF(*cell_cols).select(
        fixed_width_line([F.col(name) for name in cell_cols], width).alias("line")
    )
    if mode == "append" and any(name.startswith("part-") for name in existing_names):
        append_count = sum(name.startswith("appended-") for name in existing_names)
        files.move(
            spark,
            _write_to_staging(lines, path),
            f"{path}/appended-{append_count + 1:05d}",
        )
    else:
        header_line = fixed_width_line([F.lit(header) for header in headers], width)
        header_df = spark.range(1, numPartitions=1).select(header_line.alias("line"))
        _promote_staged_report(
            spark, _write_to_staging(header_df.union(lines), path), path
        )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as `line_no` (1-based) and `line` columns."""
    return read_reports(spark, [path]).drop("report")


def read_reports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read multiple reports, with each report's directory name in the `report` column."""
    numbered_lines = number_lines(scan_lines(spark.read, list(paths)), _locate_splits)
    return numbered_lines.select(
        "report", F.col("line_number").alias("line_no"), "line"
    )


def preview_report(spark: SparkSession, path: str, num_rows: int = 20) -> str:
    """Return the header and first `num_rows` rows of a report for console output."""
    lines = scan_lines(spark.read, path).withColumn(
        "scan_position", F.monotonically_increasing_id()
    )
    preview_lines = lines.orderBy(*_reading_order(), "scan_position").limit(
        num_rows + 1
    )
    return "\n".join(row.line for row in preview_lines.collect())


def _write_to_staging(lines: DataFrame, path: str) -> str:
    """Write `lines` to a new hidden staging directory next to `path` and return that directory."""
    parent, _, name = files.qualify_path(lines.sparkSession, path).rpartition("/")
    staging_dir = f"{parent}/_{name}-{uuid4().hex}"
    try:
        lines.write.text(staging_dir)
    except Exception:
        fs, hadoop_path = files.resolve(lines.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)
        raise
    return staging_dir


def _promote_staged_report(spark: SparkSession, staging_dir: str, path: str) -> None:
    if files.exists(spark, path):
        parent, _, name = files.qualify_path(spark, path).rpartition("/")
        files.move(
            spark,
            path,
            f"{parent}/_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
        )
    files.move(spark, staging_dir, path)


def _reading_order() -> list[str | Column]:
    append_index = F.regexp_extract("file_path", r"/appended-(\d+)/[^/]+$", 1).try_cast(
        "long"
    )
    part_index = F.regexp_extract("file_path", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    return [append_index, part_index, "file_path", "split_start"]


def _locate_splits(splits: DataFrame) -> DataFrame:
    report_splits = splits.withColumn(
        "report", F.regexp_extract("file_path", r"([^/]+)/(?:appended-\d+/)?[^/]+$", 1)
    )
    return report_splits.withColumn(
        "first_line",
        1 + lines_before(Window.partitionBy("report").orderBy(*_reading_order())),
    )
