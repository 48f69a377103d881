"""Word shingle sets used to represent texts in similarity joins."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cardsieve.llm.arrays import (
    changes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from cardsieve.llm.texts import (
    NON_WHITESPACE,
    Texts,
    Words,
    split_batches,
    iter_text_slices,
)
from cardsieve.session import shuffle_partitions

# Approximate number of shingles a task sorts at once when searching for shared shingles.
_SHINGLES_PER_SLOT = 1 << 20

# Bytes of source text per batch of packets, and the per-batch count above which a shingle is considered frequent.
_PACKET_SOURCE_BYTES = 4 << 20
_FREQUENT_SHINGLE_THRESHOLD = 16


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the `width`-word shingles of the ASCII-lowercased text. A shorter text is one shingle, unless it has no words."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's `shingle_set`, concatenated, and the size of each set."""
    chunks = [
        _hash_chunk(Texts.of(texts[row_slice]), width)
        for row_slice in iter_text_slices(texts)
    ]
    hashes, sizes = map(np.concatenate, zip(*chunks, strict=True))
    return hashes, sizes


def summarize_shingle_set(text: str | Column, width: int) -> Column:
    """Return a struct with the `size` and 128-bit `digest` of a text's shingle set."""

    @F.arrow_udf("size long, digest binary")
    def summarize_set(texts: pa.Array) -> pa.Array:
        hashes, sizes = hash_shingle_sets(texts, width)
        digests = [
            xxh3_128_digest(hashes[start:end].tobytes())
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
        return pa.StructArray.from_arrays([sizes, digests], ["size", "digest"])

    # Mark the UDF as nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return summarize_set.asNondeterministic()(text)


def find_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return the `owner` and 32-bit `fingerprint` of each shingle of `text` that also occurs in another row.

    The result may include a few false positives. If there is a `component` column, its values must be non-negative,
    and only matches across components count.

    Shingles are hash-partitioned into slots of bounded size and shuffled as packets of fingerprints, which rarely
    collide within a slot. To avoid skew, a shingle that is frequent within a batch is marked as shared immediately,
    and only two representative occurrences are sent to its slot.
    """
    slots = max(
        total_shingles // _SHINGLES_PER_SLOT, 4 * shuffle_partitions(texts.sparkSession)
    )
    schema = (
        "slot long, fingerprints array<int>, owners array<long>, components array<long>"
    )
    texts = texts.select("owner", "text", *{"component"} & set(texts.columns))
    # Frequency is measured per batch, so sort to keep the batches deterministic across task retries.
    packets = texts.sortWithinPartitions("owner", "text").mapInArrow(
        partial(_build_packets, width, slots), schema
    )
    return packets.groupBy("slot").applyInArrow(
        _filter_shared_occurrences, "owner long, fingerprint int"
    )


def _hash_chunk(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts.lower(), NON_WHITESPACE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = words.phrase_hashes(
        concat_ranges(words.offsets[:-1], counts),
        np.repeat(np.minimum(words.counts, width), counts),
    )
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = changes(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], np.diff(sizes_to_offsets(is_distinct)[offsets])


def _build_packets(
    width: int, slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one packet per batch and slot. Occurrences already marked as shared are routed to a negative slot."""
    for batch in split_batches(batches, _PACKET_SOURCE_BYTES):
        hashes, sizes = hash_shingle_sets(batch["text"], width)
        order = _argsort_by_high_bits(hashes)
        hashes = hashes[order]
        rows = np.repeat(np.arange(len(batch), dtype=np.int32), sizes)[order]
        run_starts, run_lengths = find_runs(hashes)
        is_frequent = run_lengths > _FREQUENT_SHINGLE_THRESHOLD
        frequent_starts = run_starts[is_frequent]
        needs_check = np.ones(len(hashes), bool)
        needs_check[
            concat_ranges(frequent_starts + 2, run_lengths[is_frequent] - 2)
        ] = False

        slot_ids = ((hashes[needs_check] >> 32) * slots >> 32).view(np.int64)
        run_starts, _ = find_runs(slot_ids)
        offsets = np.append(run_starts, [len(slot_ids), len(hashes)])
        order = np.argsort(~needs_check, kind="stable")
        owners = batch["owner"].to_numpy()[rows[order]]
        components = to_list_array(0 * offsets, owners[:0])
        if "component" in batch.schema.names:
            component_ids = batch["component"].to_numpy()[rows]
            component_ids[frequent_starts] = -1
            components = to_list_array(offsets, component_ids[order])
        yield pa.record_batch(
            {
                "slot": np.append(
                    slot_ids[run_starts], -1 - int(mix64(owners[:1]).sum()) % slots
                ),
                "fingerprints": to_list_array(offsets, hashes.astype(np.int32)[order]),
                "owners": to_list_array(offsets, owners),
                "components": components,
            }
        )


def _filter_shared_occurrences(packets: pa.Table) -> pa.Table:
    fingerprints, owners, components = (
        column.combine_chunks().flatten().to_numpy() for column in packets.columns[1:]
    )
    occurrences = pa.table({"owner": owners, "fingerprint": fingerprints})
    if packets["slot"][0].as_py() < 0:
        return occurrences
    order = _argsort_by_high_bits(fingerprints.astype(np.uint64) << 32)
    run_starts, run_lengths = find_runs(fingerprints[order])
    is_shared = run_lengths > 1
    if len(components):
        is_shared = np.minimum.reduceat(
            components[order], run_starts
        ) < np.maximum.reduceat(components[order], run_starts)
    return occurrences.take(order[np.repeat(is_shared, run_lengths)])


def _argsort_by_high_bits(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort by the upper 32 bits.

    Packing the indices into the lower bits and sorting the values is several times faster than `np.argsort`.
    """
    return (
        np.sort(values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)).view(
            np.int64
        )
        & 0xFFFFFFFF
    )
