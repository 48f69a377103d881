"""A Spark job that uses a `Matcher` to find and remove every window that occurs more than once in a corpus.

The matcher buckets each window by content alone, so identical windows land in the same bucket. Adjacent windows
usually share a bucket and are shuffled together as one segment. The job has four stages:

1. Fingerprint the segments. A segment that is alone in its bucket has no duplicates, so its text is never shuffled.
2. Aggregate identical segments, so that even a passage in a third of all documents becomes one row with a count.
3. Use the matcher to compare the text of each bucket's distinct segments. Oversized buckets are processed
   recursively with a finer matcher. Nothing is capped or sampled.
4. Join the repeated spans back to every occurrence of their segment and remove them from the documents.

Identical segments are identified by bucket and a 64-bit content hash. All other comparisons use the full text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardsieve.llm.arrays import merge_spans, find_segment_indices, find_runs
from cardsieve.llm.frames import store
from cardsieve.llm.texts import (
    CHUNK_BYTES,
    SPANS_TYPE,
    Texts,
    flatten_spans,
    split_batches,
    to_span_lists,
)
from cardsieve.operators.joins import lookup_join

MAX_BUCKET_BYTES = 4 << 20

# Periodic text can map to the same bucket indefinitely, so its segments are split after this many bytes.
_SEGMENT_BYTES = 1024

# Rows with the same text key contain the same text and have the same spans removed.
_TEXT_KEY = ["owner", "checksum"]
_SEGMENT_KEY = ["bucket", "content"]


class Segments(NamedTuple):
    """Sorted spans of a `Texts` buffer, each with the unsigned 64-bit bucket ID shared by all of its windows."""

    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray


class Matcher(Protocol):
    """A strategy for finding duplicate windows."""

    # DDL schema of the columns returned by `report`.
    columns: str

    def prepare(self, texts: Texts) -> Texts:
        """Normalize the texts. All spans refer to the result, and re-normalizing any segment of it must be a no-op."""

    def stretches(self, texts: Texts) -> Segments:
        """Return segments that cover each window exactly once, with no duplicate windows within a segment."""

    def finer(self) -> Self | None:
        """Return a matcher with smaller buckets, or None if all windows in a bucket are already identical."""

    def repeats(
        self, block: Texts, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of repeated windows, weighting each text in `block` by `copies`."""

    def report(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        """Build the output columns for `texts` with the given sorted, disjoint spans removed."""


def remove_repeats(
    docs: DataFrame, matcher: Matcher, max_bucket_bytes: int
) -> DataFrame:
    """Remove repeated windows and return `doc_id` plus the matcher's output columns for each row of `docs`."""
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("owner"),
        F.hash("text").alias("checksum"),
        F.col("text").cast("binary").alias("text"),
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), matcher, max_bucket_bytes)
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {matcher.columns}"
    )
    return texts.join(store(spans_by_text), _TEXT_KEY, "left").mapInArrow(
        partial(_build_report_batches, matcher), schema
    )


def split_windows_by_anchor(
    offsets: np.ndarray, length: int, anchor_changes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows of `length` units into segments, splitting at anchor changes and text boundaries.

    Returns each segment's start offset, exclusive end offset and index in `anchor_changes`.
    """
    boundaries = np.union1d(anchor_changes, offsets)
    starts = boundaries[:-1]
    ends = np.minimum(
        boundaries[1:] + length - 1, offsets[find_segment_indices(offsets, starts) + 1]
    )
    has_full_window = ends - starts >= length
    return (
        starts[has_full_window],
        ends[has_full_window],
        find_segment_indices(anchor_changes, starts[has_full_window]),
    )


def hash_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each span."""
    view = memoryview(texts.data)
    spans = map(slice, starts.tolist(), ends.tolist())
    return np.fromiter(map(xxh3_64_intdigest, map(view.__getitem__, spans)), np.uint64)


def _find_repeated_spans(
    texts: DataFrame, matcher: Matcher, max_bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping [`start`, `end`) spans that cover exactly the repeated windows of each text."""
    segments = _find_shared_segments(texts, matcher)
    distinct_segments = segments.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        *(F.first(name).alias(name) for name in [*_TEXT_KEY, "start", "end"]),
    )
    segment_struct = F.struct(*_SEGMENT_KEY, "copies", "start", "end")
    segments_by_text = distinct_segments.groupBy(*_TEXT_KEY).agg(
        F.collect_list(segment_struct).alias("spans")
    )
    source_texts = (
        texts.drop("copies")
        .join(store(segments_by_text), _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
    )
    schema = "bucket long, content long, copies long, text binary"
    excerpts = store(
        source_texts.mapInArrow(partial(_extract_excerpts, matcher), schema)
    )
    matches = lookup_join(
        segments, _find_excerpt_spans(excerpts, matcher, max_bucket_bytes), _SEGMENT_KEY
    )
    absolute_offsets = [
        (F.col("start") + F.col("span")[name]).alias(name) for name in ("start", "end")
    ]
    return matches.select(*_TEXT_KEY, *absolute_offsets)


def _find_shared_segments(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the location, `bucket` and `content` hash of every segment whose bucket occurs more than once."""
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, start int, bytes int, anchors int, bucket long, content long"
    segments = store(texts.mapInArrow(partial(_fingerprint_segments, matcher), schema))
    if "copies" not in texts.columns:
        segments = segments.withColumn("copies", F.lit(1))
    bucket_counts = segments.groupBy("bucket").agg(
        F.sum(F.col("anchors") * F.col("copies")).alias("uses")
    )
    shared = lookup_join(
        segments.drop("anchors"),
        store(bucket_counts.where("uses > 1").drop("uses")),
        ["bucket"],
        "left_semi",
    )
    return store(
        shared.withColumn("end", F.col("start") + F.col("bytes")).drop("bytes")
    )


def _find_excerpt_spans(
    excerpts: DataFrame, matcher: Matcher, max_bucket_bytes: int
) -> DataFrame:
    """Return one row per repeated `span` in the distinct segments."""
    bucket_sizes = excerpts.groupBy("bucket").agg(
        F.sum(F.length("text")).alias("bytes")
    )
    oversized_buckets = store(
        bucket_sizes.where(F.col("bytes") > max_bucket_bytes).drop("bytes")
    )
    finer_matcher = matcher.finer()
    if finer_matcher is None or oversized_buckets.isEmpty():
        return _compare_buckets(excerpts, matcher)

    key_renames = dict(zip(_SEGMENT_KEY, _TEXT_KEY, strict=True))
    to_refine = store(
        lookup_join(
            excerpts, oversized_buckets, ["bucket"], "left_semi"
        ).withColumnsRenamed(key_renames)
    )
    refined = _find_repeated_spans(to_refine, finer_matcher, max_bucket_bytes).select(
        *_TEXT_KEY, F.struct("start", "end")
    )
    return _compare_buckets(
        lookup_join(excerpts, oversized_buckets, ["bucket"], "left_anti"), matcher
    ).union(refined)


def _compare_buckets(excerpts: DataFrame, matcher: Matcher) -> DataFrame:
    partitioned = excerpts.repartition("bucket").sortWithinPartitions("bucket")
    matches = partitioned.mapInArrow(
        partial(_compare_excerpts, matcher),
        f"bucket long, content long, spans {SPANS_TYPE}",
    )
    return store(matches.select(*_SEGMENT_KEY, F.explode("spans").alias("span")))


def _fingerprint_segments(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, merging adjacent segments in the same bucket and recording their count in `anchors`."""
    for batch in split_batches(batches):
        texts = matcher.prepare(Texts.of(batch["text"]))
        starts, ends, buckets = matcher.stretches(texts)
        rows = find_segment_indices(texts.offsets, starts)
        run_starts, run_lengths = find_runs(rows, buckets)
        run_starts, run_lengths = find_runs(
            rows,
            buckets,
            (starts - np.repeat(starts[run_starts], run_lengths)) // _SEGMENT_BYTES,
        )
        rows, starts, ends = (
            rows[run_starts],
            starts[run_starts],
            ends[run_starts + run_lengths - 1],
        )
        yield pa.record_batch(
            {
                name: batch[name].take(rows)
                for name in batch.schema.names
                if name != "text"
            }
            | {
                "start": (starts - texts.offsets[rows]).astype(np.int32),
                "bytes": (ends - starts).astype(np.int32),
                "anchors": run_lengths.astype(np.int32),
                "bucket": buckets[run_starts].view(np.int64),
                "content": hash_spans(texts, starts, ends).view(np.int64),
            }
        )


def _extract_excerpts(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = matcher.prepare(Texts.of(batch["text"]))
        starts, ends, _ = flatten_spans(texts.offsets, batch["spans"])
        segments = batch["spans"].flatten()
        columns = {name: segments.field(name) for name in [*_SEGMENT_KEY, "copies"]}
        yield pa.record_batch(
            columns | {"text": pa.array(texts.pieces(starts, ends), pa.binary())}
        )


def _compare_excerpts(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_bucket(batches):
        buckets, content_hashes, copies, excerpts = map(list, zip(*rows, strict=True))
        block = Texts.joining(excerpts)
        starts, ends = matcher.repeats(block, np.array(copies))
        spans = to_span_lists(
            block.offsets,
            *merge_spans(starts, ends, find_segment_indices(block.offsets, starts)),
        )
        yield pa.record_batch(
            {"bucket": buckets, "content": content_hashes, "spans": spans}
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Regroup excerpts into blocks without splitting any bucket. The input must be sorted by bucket."""
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    block, block_bytes = [], 0
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        for row in bucket_rows:
            block.append(row)
            block_bytes += len(row[-1])
        if block_bytes >= CHUNK_BYTES:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _build_report_batches(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = matcher.prepare(Texts.of(batch["text"]))
        starts, ends = merge_spans(*flatten_spans(texts.offsets, batch["spans"]))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **matcher.report(texts, starts, ends)}
        )
