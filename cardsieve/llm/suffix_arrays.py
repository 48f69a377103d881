"""Remove repeated byte strings using blockwise suffix arrays (Kärkkäinen, "Fast BWT in Small Space by Blockwise
Suffix Sorting", 2007).

Repeated substrings are adjacent in a suffix array. Only suffixes with the same `length`-byte prefix need to be
colocated, so Spark buckets them by the minimizer of that prefix, and each task builds the suffix arrays for its own
buckets. A task never materializes a full suffix array: it ranks a difference-cover sample of the suffixes, then
sorts one lexicographic range at a time, using those ranks to break ties between long common prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.arrays import changes, mix64, concat_ranges, find_runs
from cardsieve.llm.repeats import (
    MAX_BUCKET_BYTES,
    Segments,
    remove_repeats,
    hash_spans,
    split_windows_by_anchor,
)
from cardsieve.llm.texts import SPANS_TYPE, Texts, to_span_lists

# The powers of two modulo 73 are a perfect difference cover: every residue is the difference of two of them.
PERIOD = 73
COVER = np.array(sorted(pow(2, exponent, PERIOD) for exponent in range(9)))

# Precompute, for each pair of residues, the smallest shift that puts both in the cover.
_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_COMMON_STEP = (_IN_COVER[:, None] & _IN_COVER[None]).argmax(axis=2).astype(np.uint8)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))

SUFFIXES_PER_RANGE = 1 << 14
_WINDOWS_PER_SCAN = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, *, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of `length` UTF-8 bytes that occurs more than once, within or across documents.

    Occurrences may overlap but never cross document boundaries. Duplicates are detected on the original input, and
    all occurrences are removed. Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the maximal
    removed `spans` (zero-based byte offsets, end exclusive) and `kept_bytes`, which is binary because a span may
    split a multibyte character.

    Null texts are treated as empty, and nothing is removed from texts shorter than `length`. Duplicate rows count
    as separate occurrences. IDs may be null or non-unique, extra columns are ignored, and empty input yields empty
    output. Texts are never truncated. `max_bucket_bytes` limits the text per suffix array and does not affect the
    result.
    """
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    return remove_repeats(
        docs, SuffixArrayMatcher(length, slack=2 * length // 3), max_bucket_bytes
    )


class SuffixSorter:
    """Sorts suffixes of `data` without reading more than `PERIOD` bytes of any of them."""

    def __init__(self, data: bytes) -> None:
        n_periods = len(data) // PERIOD + 2
        self._heads = _prefix_view(data.ljust((n_periods + 1) * PERIOD, b"\0"), PERIOD)
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(n_periods) * PERIOD, COVER).ravel(), len(data)
        )

    def sorted_ranges(
        self, suffixes: np.ndarray, size: int = SUFFIXES_PER_RANGE
    ) -> Iterator[np.ndarray]:
        """Yield the start offsets in `suffixes` in lexicographic suffix order, in chunks of roughly `size`."""
        oversampling = 16
        sample = suffixes[mix64(suffixes) % max(size // oversampling, 1) == 0]
        splitters = self._sorted(sample)[oversampling::oversampling]
        range_ids = np.zeros(len(suffixes), np.int32)
        for start in range(0, len(suffixes), size):
            range_ids[start : start + size] = self._splitters_before(
                suffixes[start : start + size], splitters
            )
        for range_id in range(len(splitters) + 1):
            yield self._sorted(suffixes[range_ids == range_id])

    def _rank_sample(self, sample: np.ndarray, end: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Positions from `end` onward get progressively lower ranks."""
        ranks = len(sample) - np.arange(len(sample))
        prefixes = self._heads[sample[sample < end]]
        order = np.argsort(prefixes)
        is_run_start = changes(prefixes[order])
        step = len(COVER)
        while True:
            ranks[order] = sorted_ranks = np.cumsum(is_run_start) + len(sample)
            if is_run_start.all():
                return ranks
            keys = sorted_ranks << 32 | ranks.take(order + step, mode="clip")
            key_order = np.argsort(keys, kind="stable")
            order = order[key_order]
            is_run_start = changes(keys[key_order])
            step = 2 * step

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that have equal `PERIOD`-byte prefixes, returning -1, 0 or 1 for each pair."""
        shifts = _COMMON_STEP[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shifts) - self._rank(right + shifts))

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(sample_positions, PERIOD)
        return self._ranks[periods * len(COVER) + _COVER_INDEX[residues]]

    def _splitters_before(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        prefixes = self._heads[suffixes]
        splitter_prefixes = self._heads[splitters]
        counts = np.searchsorted(splitter_prefixes, prefixes)
        tied = np.arange(len(suffixes))
        while len(tied := tied[counts[tied] < len(splitters)]):
            tied = tied[prefixes[tied] == splitter_prefixes[counts[tied]]]
            tied = tied[self._compare_tied(suffixes[tied], splitters[counts[tied]]) > 0]
            counts[tied] += 1
        return counts

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break ties with a quicksort vectorized across all groups of equal prefixes."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes)
        suffixes, positions = suffixes[order], np.arange(len(suffixes))
        _, run_lengths = find_runs(prefixes[order])
        rng = np.random.default_rng(0)
        while len(positions := positions[np.repeat(run_lengths > 1, run_lengths)]):
            run_lengths = run_lengths[run_lengths > 1]
            tied_suffixes = suffixes[positions]
            pivots = np.repeat(
                np.cumsum(run_lengths) - 1 - rng.integers(run_lengths), run_lengths
            )
            partition_keys = 3 * pivots + self._compare_tied(
                tied_suffixes, tied_suffixes[pivots]
            )
            order = np.argsort(partition_keys, kind="stable")
            suffixes[positions] = tied_suffixes[order]
            _, run_lengths = find_runs(partition_keys[order])
        return suffixes


def find_minimizers(
    data: bytes, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the `length`-byte windows where the minimizer changes, and each new minimizer's position.

    A window's minimizer is its `ngram_size`-byte substring with the smallest hash. Ties go to the leftmost one.
    """
    byte_values = np.frombuffer(data, np.uint8)
    chunks = [np.empty((2, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        hashes = byte_values[
            chunk_start : chunk_start + _WINDOWS_PER_SCAN + length - 1
        ].astype(np.uint32)
        for step, factor in zip(
            _doubling_steps(ngram_size),
            mix64(np.arange(32)).astype(np.uint32) | 1,
            strict=False,
        ):
            hashes = (hashes[:-step] * factor ^ hashes[step:]) * factor
        minima = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(length - ngram_size + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        change_points = np.flatnonzero(changes(minima))
        chunks.append(
            chunk_start
            + np.stack([change_points, minima[change_points].astype(np.uint32)])
        )
    change_points, positions = np.concatenate(chunks, axis=1)
    is_new = changes(positions)
    return change_points[is_new], positions[is_new]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one item to `width` items by doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _prefix_view(data: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of every `length`-byte window, as fixed-width strings that compare bytewise."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)


@dataclass(frozen=True)
class SuffixArrayMatcher:
    """A `Matcher` for windows of `length` bytes, bucketed by minimizers of `length - slack` bytes."""

    length: int
    slack: int

    columns = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary"

    def prepare(self, texts: Texts) -> Texts:
        return texts

    def stretches(self, texts: Texts) -> Segments:
        ngram_size = self.length - self.slack
        change_points, positions = find_minimizers(texts.data, self.length, ngram_size)
        starts, ends, anchor_indices = split_windows_by_anchor(
            texts.offsets, self.length, change_points
        )
        return Segments(
            starts,
            ends,
            hash_spans(
                texts, positions[anchor_indices], positions[anchor_indices] + ngram_size
            ),
        )

    def finer(self) -> Self | None:
        return replace(self, slack=self.slack // 20) if self.slack else None

    def repeats(
        self, block: Texts, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        window_counts = np.diff(block.offsets) - self.length + 1
        suffixes = concat_ranges(block.offsets[:-1], window_counts)
        is_repeated = np.zeros(len(block.data), bool)
        is_repeated[suffixes] = np.repeat(copies > 1, window_counts)
        windows = _prefix_view(block.data, self.length)
        sorted_suffixes = suffixes[:0]
        for next_range in SuffixSorter(block.data).sorted_ranges(suffixes):
            sorted_suffixes = np.append(sorted_suffixes[-1:], next_range)
            duplicates = np.flatnonzero(~changes(windows[sorted_suffixes]))
            is_repeated[sorted_suffixes[duplicates]] = is_repeated[
                sorted_suffixes[duplicates - 1]
            ] = True
        starts = np.flatnonzero(is_repeated)
        return starts, starts + self.length

    def report(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        kept_texts = texts.without(starts, ends)
        return {
            "n_bytes": pa.array(np.diff(texts.offsets)),
            "n_removed": pa.array(np.diff(texts.offsets - kept_texts.offsets)),
            "spans": to_span_lists(texts.offsets, starts, ends),
            "kept_bytes": pa.array(list(kept_texts), pa.binary()),
        }
