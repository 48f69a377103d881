"""NumPy idioms for the ragged data inside one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes begin when laid end to end, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The piece that holds each place."""
    return np.searchsorted(offsets, places, side="right") - 1


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the size of each run of equal rows."""
    firsts = np.flatnonzero(changes(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join the spans of one owner that overlap or touch. Spans of different owners must not overlap."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = changes(owners[order])
    opens[1:] |= starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that exceed `limit` by less than their last item."""
    firsts, counts = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return map(slice, firsts.tolist(), (firsts + counts).tolist())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column with one list for each piece of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
