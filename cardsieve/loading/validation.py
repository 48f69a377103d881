"""Processing steps shared by all feeds: split, clean, cast, validate and deduplicate by key."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.fields import cast_field, clean_field, split_fields
from cardsieve.operators.joins import (
    lookup_join,
    bloom_filter_by_keys,
    split_by_bloom_filter,
)
from cardsieve.operators.keys import first_per_key, last_per_key
from cardsieve.operators.projections import with_columns_once
from cardsieve.schemas import LOAD_ORDER
from cardsieve.sources.feed_files import scan_feed, with_load_order
from cardsieve.sources.scratch import materialize

WRONG_FIELD_COUNT = "field_count"
DUPLICATE_KEY = "duplicate_key"
BLANK = "blank"


def is_header() -> Column:
    """Return whether a line is the first in its file. A header anywhere else is treated as an invalid line."""
    return F.col("line_number") == 1


def is_blank() -> Column:
    """Return whether a line is empty after trimming."""
    return clean_field(F.col("line")) == ""


def split_lines(
    lines: DataFrame, fields: Sequence[str], separator: str = ","
) -> DataFrame:
    """Add `field_count` and one string column per field. Missing trailing fields are null."""
    parts = F.col("_parts")
    columns = {"field_count": F.size(parts)} | {
        name: F.get(parts, index) for index, name in enumerate(fields)
    }
    return (
        lines.withColumn("_parts", split_fields(F.col("line"), separator))
        .withColumns(columns)
        .drop("_parts")
    )


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the padding from `columns`."""
    return df.withColumns({name: clean_field(F.col(name)) for name in columns})


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in `schema`. Values that cannot be cast become null."""
    current_types = {field.name: field.dataType for field in df.schema}
    fields_to_cast = [
        field
        for field in schema
        if current_types.get(field.name, field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: cast_field(F.col(field.name), field.dataType)
            for field in fields_to_cast
        }
    )


def first_reject_reason(reject_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching reject condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in reject_conditions.items())
    )


def delivery_label(checksums: Mapping[int, int]) -> str:
    """Build a deterministic delivery label from file IDs and checksums."""
    if not checksums:
        return "no-files"
    return f"files-{min(checksums)}-{max(checksums)}-{reduce(operator.xor, checksums.values()) % 2**64:X}"


@dataclass(frozen=True)
class Feed:
    """A feed's file layout, validation rules and target table schema.

    `derive` returns expressions for the columns that need more than a cast. `faults` returns the named
    reject conditions, evaluated on the converted columns, in order of precedence.
    `evidence` lists the columns of a rejected line that may be stored in the quarantine.
    """

    name: str
    fields: Sequence[str]
    schema: StructType
    key: Sequence[str]
    derive: Callable[[], dict[str, Column]]
    faults: Callable[[], dict[str, Column]]
    evidence: Sequence[str]
    separator: str = ","

    def split(self, lines: DataFrame) -> DataFrame:
        """Split each `line` into raw field columns."""
        return split_lines(lines, self.fields, self.separator)

    def check(self, lines: DataFrame) -> "CheckedLines":
        """Parse and validate lines that have a `file_id` and a `line_number`, such as archived ones."""
        return CheckedLines(self, self._parse(lines))

    def check_scanned(self, scanned: DataFrame) -> "CheckedLines":
        """Parse and validate lines from a file scan or micro-batch, reading the files only once."""
        return CheckedLines(self, with_load_order(self._parse(scanned)))

    def check_files(self, spark: SparkSession, path: str) -> "CheckedLines":
        """Parse and validate one delivered file, or all files under a directory."""
        return self.check_scanned(scan_feed(spark, path))

    def _parse(self, lines: DataFrame) -> DataFrame:
        count_ok = F.col("field_count") == len(self.fields)
        # Field positions are unreliable when the field count is wrong, so set every field to null.
        cleaned = self.split(lines).withColumns(
            {name: F.when(count_ok, clean_field(F.col(name))) for name in self.fields}
        )
        converted = cast_columns(cleaned.withColumns(self.derive()), self.schema)
        reject_conditions = {
            BLANK: ~count_ok & is_blank(),
            WRONG_FIELD_COUNT: ~count_ok,
            **self.faults(),
        }
        columns = {name: F.col(name) for name in self.schema.names} | {
            "reason": first_reject_reason(reject_conditions)
        }
        return with_columns_once(converted, columns).select(*lines.columns, *columns)


class DeduplicationResult(NamedTuple):
    """A deduplicated delivery: accepted rows with their source positions, and rejected rows to quarantine."""

    accepted: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class CheckedLines:
    """Parsed feed lines with their source position, target columns and reject `reason` (null if valid)."""

    feed: Feed
    lines: DataFrame

    def materialized(self) -> Self:
        """Return a materialized copy that can be reused without reparsing."""
        return replace(self, lines=materialize(self.lines))

    def checksums(self) -> dict[int, int]:
        """Return each file's checksum by `file_id`. Only one entry per file is collected to the driver."""
        return dict(
            self.lines.groupBy("file_id")
            .agg(F.bit_xor(F.xxhash64(*LOAD_ORDER, "line")))
            .collect()
        )

    def label(self) -> str:
        """Return a content-based label that tables use as the delivery's idempotency key."""
        return delivery_label(self.checksums())

    def without_files(self, files: DataFrame) -> Self:
        """Exclude lines whose `file_id` appears in `files`."""
        return replace(
            self,
            lines=lookup_join(
                self.lines, files.select("file_id"), ["file_id"], "left_anti"
            ),
        )

    def data_lines(self) -> DataFrame:
        """Return all lines except file headers and blank lines."""
        return self.lines.where(~is_header() & ~F.col("reason").eqNullSafe(BLANK))

    def valid(self) -> DataFrame:
        """Return the valid lines, including those with duplicate keys."""
        return self.lines.where(~is_header() & F.col("reason").isNull())

    def valid_fields(self) -> DataFrame:
        """Return the cleaned string fields of valid lines, including fields not stored in the target table."""
        raw_fields = self.feed.split(self.valid().select(*LOAD_ORDER, "line"))
        return clean_columns(raw_fields, self.feed.fields).select(
            *LOAD_ORDER, *self.feed.fields
        )

    def first_valid(self) -> DataFrame:
        """Return the first valid line per key, as kept by a load. Invalid lines do not affect deduplication."""
        return first_per_key(self._for_table(self.valid()), self.feed.key, LOAD_ORDER)

    def last_valid(self) -> DataFrame:
        """Return the last valid line per key, as kept by a merge.

        All keys are shuffled, but full rows only for duplicate keys and Bloom filter false positives. The lines are
        read several times, so materialize them first.
        """
        df = self._for_table(self.valid())
        key = self.feed.key
        possible_duplicates, unique_rows = split_by_bloom_filter(
            df, df.groupBy(*key).count().where("count > 1"), key
        )
        return last_per_key(possible_duplicates, key, LOAD_ORDER).unionByName(
            unique_rows
        )

    def table_rows(self) -> DataFrame:
        """Return the deduplicated rows a load would produce, in the target table's schema."""
        return self.first_valid().select(*self.feed.schema.names)

    def invalid(self) -> DataFrame:
        """Return quarantine rows for the lines that fail validation."""
        return self._for_quarantine(
            self.data_lines().where(F.col("reason").isNotNull())
        )

    def contested_keys(self, existing: DataFrame | None = None) -> DataFrame:
        """Find keys of valid lines that are duplicated or already in `existing`, with the first position as `winner`.

        Existing rows have a null source position, which sorts before every line. Only keys and positions are
        shuffled, and a Bloom filter first drops nearly all existing keys that match no incoming line.
        """
        key = list(self.feed.key)
        key_rows = self.valid().select(*key, *LOAD_ORDER)
        if existing is not None:
            key_rows = key_rows.unionByName(
                bloom_filter_by_keys(existing.select(*key), key_rows, key),
                allowMissingColumns=True,
            )
        key_stats = key_rows.groupBy(*key).agg(
            F.min(F.struct(*LOAD_ORDER)).alias("winner"), F.count("*").alias("claims")
        )
        return materialize(key_stats.where(F.col("claims") > 1).drop("claims"))

    def admit(self, existing: DataFrame | None = None) -> DeduplicationResult:
        """Accept the first valid line for each key not already in `existing`, and reject all other lines.

        If the duplicate keys are small enough to broadcast, the lines themselves are not shuffled. Otherwise the
        target columns are shuffled once, and raw text only for duplicate keys and Bloom filter false positives.
        The lines are read several times, so materialize them first.
        """
        position = F.struct(*LOAD_ORDER)
        first_position = F.col("winner")
        key = self.feed.key
        valid = self.valid()
        duplicate_keys = self.contested_keys(existing)
        joined = lookup_join(valid, duplicate_keys, key, "left")
        conflicting_lines = lookup_join(
            bloom_filter_by_keys(valid, duplicate_keys, key), duplicate_keys, key
        )
        duplicates = conflicting_lines.where(first_position != position).withColumn(
            "reason", F.lit(DUPLICATE_KEY)
        )
        return DeduplicationResult(
            accepted=self._for_table(
                joined.where(first_position.isNull() | (first_position == position))
            ),
            refused=self.invalid().unionByName(self._for_quarantine(duplicates)),
        )

    def _for_table(self, lines: DataFrame) -> DataFrame:
        return lines.select(*self.feed.schema.names, *LOAD_ORDER)

    def _for_quarantine(self, lines: DataFrame) -> DataFrame:
        return lines.select(*LOAD_ORDER, "reason", *self.feed.evidence)
