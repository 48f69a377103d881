"""Determine the load order of feed files and restore them from the archive.

Files load in `file_id` order. If the first number in a file name starts a date, the ID is the digits of that date and
its optional time. Otherwise it is the first number, or 0 if there is none. So `tx_2024-09-02.csv` loads before
`tx_20240903.csv`, and `day 9.csv` before `day 10.csv`. A very large file may instead arrive in chunks, each in its
own directory `file_id=<id>/first_line=<number of its first line>`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.sources import files
from cardsieve.sources.lines import lines_before, number_lines, scan_lines
from cardsieve.sources.scratch import new_folder

MIN_LINES_PER_CHUNK = 10_000
MAX_LINES_PER_CHUNK = 2_000_000

_CHUNK_PATH_PATTERN = r"/file_id=(-?\d+)/first_line=(-?\d+)/[^/]+$"
_NAME_FROM_FIRST_DIGIT = r"/(?:%\p{XDigit}{2}|[^/\d])*+(\d[^/]*)$"
_DATE_AND_TIME = r"^(\d{4})-?(\d\d|\d(?=-))-?(\d\d|(?<=-)\d)(?:[-T](\d\d)-?(\d\d)(?:-?(\d\d))?)?(?!\d)"


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of one feed file, or of all files under a directory."""
    files.require_exists(spark, path)
    return scan_lines(spark.read, path)


def list_feed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the `file_path`, `file_id` and `first_line` of every file under `feed_dir` without opening it."""
    files.require_exists(spark, feed_dir)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(feed_dir)
    )
    return with_load_position(listing.select(F.col("path").alias("file_path")))


def with_load_order(raw_lines: DataFrame) -> DataFrame:
    """Add `file_id` and `line_number` to lines from a batch scan or a streaming micro-batch."""
    return number_lines(raw_lines, _locate_splits)


def restore_files(
    archive: DataFrame, output_dir: str, lines_per_piece: int | None = None
) -> None:
    """Rebuild the original text files from archived lines and add them to `output_dir` for reloading.

    Large files are written in chunks, sized by default to give each core several. Lines missing from the
    archive are written as blank lines, which loads ignore, to preserve line numbers.
    """
    if lines_per_piece is None:
        target_chunk_size = archive.count() // (
            4 * archive.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_piece = min(
            max(target_chunk_size, MIN_LINES_PER_CHUNK), MAX_LINES_PER_CHUNK
        )
    line_number = F.col("line_number")
    chunk_window = Window.partitionBy(
        "file_id", F.floor((line_number - 1) / lines_per_piece)
    ).orderBy("line_number")
    gap_size = F.coalesce(
        line_number - F.lag(line_number).over(chunk_window) - 1, F.lit(0)
    ).cast("int")
    (
        archive.select(
            "file_id",
            F.first(line_number).over(chunk_window).alias("first_line"),
            line_number,
            F.concat(F.repeat(F.lit("\n"), gap_size), "line").alias("text"),
        )
        .sortWithinPartitions("file_id", "first_line", "line_number")
        .drop("line_number")
        .write.partitionBy("file_id", "first_line")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(output_dir)
    )


def restored(archive: DataFrame) -> str:
    """Restore archived files to a new scratch directory and return its path."""
    landing_dir = new_folder(archive.sparkSession, "landing")
    restore_files(archive, landing_dir)
    return landing_dir


def with_load_position(paths: DataFrame) -> DataFrame:
    """Add `file_id` and `first_line`, parsed from `file_path`."""

    def extract(text: str | Column, pattern: str, group_index: int) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, group_index), F.lit(""))

    suffix = F.regexp_replace(
        F.regexp_extract("file_path", _NAME_FROM_FIRST_DIGIT, 1), r"%..|[_.: ]", "-"
    )
    # Zero-pad the month and day: prepend a zero to each, then strip it where the result exceeds two digits.
    padded = F.regexp_replace(
        extract(suffix, _DATE_AND_TIME, 0), _DATE_AND_TIME, "$1-0$2-0$3-$4$5$6"
    )
    timestamp = F.regexp_replace(padded, r"-(0(?=\d\d-))?", "")
    file_id = F.coalesce(
        extract("file_path", _CHUNK_PATH_PATTERN, 1),
        timestamp,
        extract(suffix, r"^\d+", 0),
        F.lit("0"),
    )
    first_line = F.coalesce(extract("file_path", _CHUNK_PATH_PATTERN, 2), F.lit("1"))
    return paths.withColumns(
        {"file_id": file_id.cast("long"), "first_line": first_line.cast("long")}
    )


def require_distinct_load_positions(
    new_files: DataFrame, known_files: DataFrame
) -> None:
    """Raise `ValueError` if a new file has the same `file_id` and `first_line` as a different known file."""
    join_keys = ["file_id", "first_line"]
    joined = new_files.select(*join_keys, "file_path").join(
        known_files.select(*join_keys, F.col("file_path").alias("other")), join_keys
    )
    if conflict := joined.where("file_path != other").first():
        raise ValueError(
            f"{conflict.other} and {conflict.file_path} have the same file number, so their order is unknown"
        )


def _locate_splits(splits: DataFrame) -> DataFrame:
    chunk_window = Window.partitionBy("file_id", "first_line").orderBy(
        "file_path", "split_start"
    )
    first_path = F.first("file_path").over(chunk_window)
    message = F.format_string(
        "%s and %s have the same file number, so their order is unknown",
        first_path,
        "file_path",
    )
    first_line = F.when(
        F.col("file_path") == first_path,
        F.col("first_line") + lines_before(chunk_window),
    )
    return with_load_position(splits).withColumn(
        "first_line", first_line.otherwise(F.raise_error(message))
    )
