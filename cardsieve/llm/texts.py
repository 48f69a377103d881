"""Flat-buffer representation of text columns, for vectorized tokenization and hashing without per-word Python calls."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    sizes_to_offsets,
    find_segment_indices,
    slice_by_size,
    concat_ranges,
)

# Approximate bytes of text per chunk, small enough to keep a task's arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

# Lookup tables that flag which byte values are word characters. Non-ASCII bytes always are.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one buffer. Text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from a string or binary column, treating nulls as empty texts."""
        return cls.joining(
            [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        )

    @classmethod
    def joining(cls, texts: list[bytes]) -> Self:
        """Build by concatenating a list of byte strings."""
        return cls(
            b"".join(texts), sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Extract the given spans from the buffer."""
        return [
            self.data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given spans removed. Spans must be sorted and non-overlapping."""
        remaining = self.pieces(np.append(0, ends), np.append(starts, len(self.data)))
        return Texts(
            b"".join(remaining),
            self.offsets
            - sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)],
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as spans of `data`. Text `i` has words `offsets[i]` to `offsets[i + 1]`."""

    data: bytes
    alphabet: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alphabet: bytes) -> Self:
        """Tokenize each text into maximal runs of the bytes flagged in `alphabet`."""
        is_word_byte = np.frombuffer(
            b"\0" + texts.data.translate(alphabet) + b"\0", bool
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            texts.data, alphabet, starts, ends, np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        word_bytes = self.data.translate(
            None, bytes(byte for byte in range(256) if not self.alphabet[byte])
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        extra_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(extra_blocks ^ mix64(byte_offsets)))
        return mix64(hashes)

    def phrase_hashes(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Compute a polynomial hash of each short word n-gram, given its first word's index and its word count."""
        num_words = len(self.starts)
        powers = np.cumprod(np.full(num_words, GOLDEN_GAMMA, np.uint64))
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        inverse_powers = powers[::-1] * np.uint64(
            pow(GOLDEN_GAMMA, -num_words, 1 << 64)
        )
        return mix64(
            (prefix_sums[start_indices + sizes] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )


def iter_text_slices(
    column: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of a text column with about `target_bytes` each. An oversized text is never split."""
    return slice_by_size(pc.binary_length(column).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def to_span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert sorted flat-buffer spans to a `SPANS_TYPE` column, relative to the start of each segment."""
    base_offsets = offsets[find_segment_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(np.searchsorted(starts, offsets), spans)


def flatten_spans(
    offsets: np.ndarray, column: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a `SPANS_TYPE` column into buffer start offsets, end offsets and row indices."""
    spans = column.flatten()
    row_indices = pc.list_parent_indices(column).to_numpy()
    return (
        spans.field("start").to_numpy() + offsets[row_indices],
        spans.field("end").to_numpy() + offsets[row_indices],
        row_indices,
    )
