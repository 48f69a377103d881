"""Remove repeated word sequences using recompression (Jeż, "Recompression: a Simple and Powerful Technique for Word
Equations", 2016).

Each round replaces runs of the same symbol, then left/right symbol pairs, with new symbols. A symbol's name and
side are derived by hashing its content, so they are consistent across tasks without a shared dictionary.

Identical passages compress to the same symbols, except near their boundaries. To avoid missing matches there, each
symbol tracks its context: the range of words its creation depended on. If that context lies inside a window, the
symbol is created in every occurrence of the window. The best-ranked such symbol is the window's anchor. Spark then
finds anchors that occur more than once in the corpus, and only their windows are compared word for word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from cardsieve.llm.repeats import (
    MAX_BUCKET_BYTES,
    Segments,
    remove_repeats,
    split_windows_by_anchor,
)
from cardsieve.llm.texts import NON_WHITESPACE, SPANS_TYPE, Texts, Words, to_span_lists

# Symbols of ANCHOR_WORDS words rarely repeat by chance, so longer ones are no better as anchors. ROUNDS is
# high enough to produce one in most windows. Neither setting affects the output.
ANCHOR_WORDS = 7
ROUNDS = 8

_WINDOWS_PER_SCAN = 1 << 15


def remove_repeated_words(
    docs: DataFrame, window: int = 35, *, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed. Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the
    removed `spans` (zero-based word offsets, end exclusive) and `kept_text` (remaining words joined by single spaces).

    Null texts have no words, and nothing is removed from texts shorter than the window. Duplicate rows count as
    separate occurrences. IDs may be null or non-unique, extra columns are ignored, and empty input yields empty
    output. Texts are never truncated. `max_bucket_bytes` limits how much text is compared at once and does not
    affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    return remove_repeats(docs, RecompressionMatcher(window), max_bucket_bytes)


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (`names`), word spans [`starts`, `ends`) and contexts [`lows`, `highs`)."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the symbols at `indices`."""
        return Symbols(*(column.take(indices) for column in self))


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the single-word symbols, followed by the symbols created in each compression step."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    yield Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    sequence = Symbols(
        word_hashes.copy(), positions, positions + 1, positions.copy(), positions + 1
    )
    for round_index in range(ROUNDS):
        sequence, new_symbols = _compress_runs(sequence, word_hashes)
        yield new_symbols
        sequence, new_symbols = _compress_pairs(sequence, round_index)
        yield new_symbols


def _compress_runs(
    sequence: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    hashes, starts, ends, lows, highs = sequence
    # One word is usually enough to show that a neighbour is a different symbol. If not, include its full context.
    first_words = word_hashes.take(starts)
    last_words = word_hashes.take(ends - 1)
    new_lows = np.minimum(lows, starts - 1)
    new_highs = np.maximum(highs, ends + 1)
    matches = np.flatnonzero(last_words[:-1] == last_words[1:])
    _widen_bounds(new_lows, new_highs, matches + 1, lows[matches], highs[matches])
    matches = np.flatnonzero(first_words[:-1] == first_words[1:])
    _widen_bounds(new_lows, new_highs, matches, lows[matches + 1], highs[matches + 1])

    is_run_start = changes(hashes)
    merged_indices = np.flatnonzero(~is_run_start)
    compressed = Symbols(hashes, starts, ends, new_lows, new_highs)
    if len(merged_indices):
        compressed = compressed.take(np.flatnonzero(is_run_start))
    run_indices = merged_indices - np.arange(1, len(merged_indices) + 1)
    np.minimum.at(compressed.lows, run_indices, new_lows[merged_indices])
    np.maximum.at(compressed.highs, run_indices, new_highs[merged_indices])
    np.maximum.at(compressed.ends, run_indices, ends[merged_indices])
    run_indices, repetitions = np.unique(run_indices, return_counts=True)
    compressed.names[run_indices] = mix64(
        mix64(compressed.names[run_indices]) + repetitions.view(np.uint64)
    )
    return compressed, compressed.take(run_indices)


def _compress_pairs(sequence: Symbols, round_index: int) -> tuple[Symbols, Symbols]:
    hashes, _, ends, lows, highs = sequence
    is_left = (hashes & np.uint64(1 << round_index)) != 0
    is_group_start = np.ones(len(hashes), bool)
    is_group_start[1:] = is_left[1:] | ~is_left[:-1]
    group_starts = np.flatnonzero(is_group_start)
    compressed = sequence.take(group_starts)
    # A left symbol depends on its successor and a right symbol on its predecessor, even if they are not paired.
    neighbours = group_starts + 2 * is_left.take(group_starts) - 1
    np.minimum(compressed.lows, lows.take(neighbours, mode="clip"), out=compressed.lows)
    np.maximum(
        compressed.highs, highs.take(neighbours, mode="clip"), out=compressed.highs
    )
    pairs = np.flatnonzero(np.diff(group_starts, append=len(hashes)) == 2)
    right_indices = group_starts.take(pairs) + 1
    compressed.names[pairs] = mix64(
        compressed.names.take(pairs) * np.uint64(GOLDEN_GAMMA)
        + hashes.take(right_indices)
    )
    compressed.ends[pairs] = ends.take(right_indices)
    return compressed, compressed.take(pairs)


def _widen_bounds(
    lows: np.ndarray,
    highs: np.ndarray,
    indices: np.ndarray,
    to_lows: np.ndarray,
    to_highs: np.ndarray,
) -> None:
    lows[indices] = np.minimum(lows[indices], to_lows)
    highs[indices] = np.maximum(highs[indices], to_highs)


def anchors(word_hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor changes and the hash of each new anchor.

    Candidates are ranked by greatest length (capped at `ANCHOR_WORDS`), then smallest hash, then creation order.
    """
    change_points = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(word_hashes) - window + 1, _WINDOWS_PER_SCAN):
        # Overlap the previous scan by one window to detect an anchor change at the chunk boundary.
        scan_start = max(chunk_start - 1, 0)
        indices, scan_hashes = _scan_anchors(
            word_hashes[scan_start : chunk_start + _WINDOWS_PER_SCAN + window - 1],
            window,
        )
        change_points.append(scan_start + indices[chunk_start - scan_start :])
        hashes.append(scan_hashes[chunk_start - scan_start :])
    return np.concatenate(change_points), np.concatenate(hashes)


def _scan_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    n_windows = len(word_hashes) - window + 1
    hashes, starts, ends, lows, highs = map(
        np.concatenate, zip(*recompress(word_hashes), strict=True)
    )
    first_windows = np.maximum(highs - window, 0)
    stop_windows = np.minimum(lows + 1, n_windows)
    candidates = np.flatnonzero(stop_windows > first_windows)
    length_penalties = np.maximum(
        ANCHOR_WORDS - (ends - starts).take(candidates), 0
    ).astype(np.uint64)
    ranks = (
        length_penalties << 60
        | hashes.take(candidates) >> 36 << 32
        | candidates.view(np.uint64)
    )
    best_ranks = _min_over_covering_intervals(
        first_windows.take(candidates), stop_windows.take(candidates), ranks, n_windows
    )
    change_points = np.flatnonzero(changes(best_ranks))
    return change_points, hashes[best_ranks[change_points].astype(np.uint32)]


def _min_over_covering_intervals(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return, for each position, the minimum value among the intervals that cover it.

    Uses a reverse sparse table: each interval updates two power-of-two blocks, and the minima are then pushed down
    to individual positions.
    """
    sizes = ends - starts
    levels = np.log2(np.arange(1, sizes.max() + 1)).astype(np.int64).take(sizes - 1)
    table = np.full((levels.max() + 1, n_positions), np.iinfo(np.uint64).max)
    np.minimum.at(table.ravel(), levels * n_positions + starts, values)
    np.minimum.at(table.ravel(), levels * n_positions + ends - (1 << levels), values)
    for level in reversed(range(len(table) - 1)):
        parents = table[level + 1]
        children = table[level]
        child_size = 1 << level
        np.minimum(children, parents, out=children)
        np.minimum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return table[0]


@dataclass(frozen=True)
class RecompressionMatcher:
    """A `Matcher` for word windows. With `whole_windows`, windows are bucketed by their full hash instead of by anchor."""

    window: int
    whole_windows: bool = False

    columns = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"

    def prepare(self, texts: Texts) -> Texts:
        """Normalize whitespace so that every word is followed by exactly one space."""
        return Texts.joining([b" ".join([*text.split(), b""]) for text in texts])

    def stretches(self, texts: Texts) -> Segments:
        words = Words.of(texts, NON_WHITESPACE)
        if self.whole_windows:
            change_points = np.arange(len(words.starts) - self.window + 1)
            hashes = words.phrase_hashes(change_points, self.window)
        else:
            change_points, hashes = anchors(words.hashes(), self.window)
        word_starts, word_ends, anchor_indices = split_windows_by_anchor(
            words.offsets, self.window, change_points
        )
        return Segments(
            words.starts[word_starts],
            words.ends[word_ends - 1] + 1,
            hashes[anchor_indices],
        )

    def finer(self) -> Self | None:
        return None if self.whole_windows else replace(self, whole_windows=True)

    def repeats(
        self, block: Texts, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(block, NON_WHITESPACE)
        window_counts = words.counts - self.window + 1
        word_starts = concat_ranges(words.offsets[:-1], window_counts)
        starts = words.starts[word_starts]
        ends = words.ends[word_starts + self.window - 1] + 1
        window_ids = (
            pa.array(block.pieces(starts, ends), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = (
            np.bincount(window_ids, np.repeat(copies, window_counts))[window_ids] > 1
        )
        return starts[is_repeated], ends[is_repeated]

    def report(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        spaces = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord(" "))
        offsets, word_starts, word_ends = (
            np.searchsorted(spaces, positions)
            for positions in (texts.offsets, starts, ends)
        )
        kept_texts = pa.array(
            [text[:-1] for text in texts.without(starts, ends)], pa.binary()
        )
        return {
            "n_words": pa.array(np.diff(offsets)),
            "n_removed": pa.array(
                np.diff(
                    sizes_to_offsets(word_ends - word_starts)[
                        np.searchsorted(word_starts, offsets)
                    ]
                )
            ),
            "spans": to_span_lists(offsets, word_starts, word_ends),
            "kept_text": kept_texts.view(pa.string()),
        }
