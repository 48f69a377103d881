"""Tests for word- and byte-level substring deduplication against a brute-force reference, plus their algorithms."""

import random
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.arrays import mix64, find_segment_indices
from cardsieve.llm.recompression import anchors, recompress, remove_repeated_words
from cardsieve.llm.suffix_arrays import (
    COVER,
    PERIOD,
    SuffixSorter,
    find_minimizers,
    remove_repeated_bytes,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def remove_repeats_brute_force(
    sequences: list[Sequence], window: int
) -> list[tuple[list, tuple]]:
    """Return the retained items and removed spans for each sequence."""
    counts = Counter(
        hash(items[i : i + window])
        for items in sequences
        for i in range(len(items) - window + 1)
    )
    results = []
    for items in sequences:
        repeat_end, removal_mask = 0, []
        for i in range(len(items)):
            repeat_end = (
                i + window if counts[hash(items[i : i + window])] > 1 else repeat_end
            )
            removal_mask.append(i < repeat_end)
        runs = [
            list(indices)
            for removed, indices in groupby(range(len(items)), removal_mask.__getitem__)
            if removed
        ]
        retained = [
            item
            for item, removed in zip(items, removal_mask, strict=True)
            if not removed
        ]
        results.append((retained, tuple((run[0], run[-1] + 1) for run in runs)))
    return results


def count_result_rows(result_df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row[4]) for row in result_df.collect()
    )


def assert_words_removed(spark, rows, window, **options):
    sequences = [tuple((text or "").encode().split()) for _, text in rows]
    assert count_result_rows(
        remove_repeated_words(
            with_conflicting_columns(documents(spark, rows)), window, **options
        )
    ) == Counter(
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            spans,
            b" ".join(retained).decode(),
        )
        for (doc_id, _), words, (retained, spans) in zip(
            rows, sequences, remove_repeats_brute_force(sequences, window), strict=True
        )
    )


def assert_bytes_removed(spark, rows, length, **options):
    sequences = [(text or "").encode() for _, text in rows]
    assert count_result_rows(
        remove_repeated_bytes(
            with_conflicting_columns(documents(spark, rows)), length, **options
        )
    ) == Counter(
        (doc_id, len(data), len(data) - len(retained), spans, bytes(retained))
        for (doc_id, _), data, (retained, spans) in zip(
            rows, sequences, remove_repeats_brute_force(sequences, length), strict=True
        )
    )


parametrize_words_and_bytes = pytest.mark.parametrize(
    ("check", "window"), [(assert_words_removed, 35), (assert_bytes_removed, 400)]
)


@parametrize_words_and_bytes
def test_handles_edge_case_rows(spark, check, window):
    check(spark, make_edge_case_rows(), window)


@parametrize_words_and_bytes
def test_keeps_repeats_shorter_than_window(spark, check, window):
    passages = [prose(size, size) for size in (34, 35, 36)]
    passages += [
        prose(size, 100).encode().hex()[: size - 2] for size in (399, 400, 401)
    ]
    texts = [
        f"{marker}{i}{marker} {text} {marker}{i}"
        for i, text in enumerate(passages)
        for marker in "<>"
    ]
    check(spark, list(enumerate(texts)), window)


@parametrize_words_and_bytes
def test_matches_do_not_cross_document_boundaries(spark, check, window):
    halves = [prose("left", 34), " " + prose("right", 34)]
    check(spark, list(enumerate([*halves * 6, "".join(halves)])), window)


@parametrize_words_and_bytes
def test_refining_oversized_buckets_preserves_matches(spark, check, window):
    shared_passage = prose("common", 80)
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {shared_passage} {prose(-doc_id, 40)}")
        for doc_id in range(1, 120)
    ]
    check(
        spark,
        [*rows, (0, "ab " * 900), (200, "ab " * 500)],
        window,
        max_bucket_bytes=1500,
    )


@pytest.mark.parametrize(
    ("check", "window"), [(assert_words_removed, 16), (assert_bytes_removed, 31)]
)
def test_matches_brute_force_on_random_binary_alphabet_texts(spark, check, window):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    check(spark, rows, window)


@pytest.mark.parametrize("check", [assert_words_removed, assert_bytes_removed])
def test_supports_window_size_one(spark, check):
    check(spark, [(1, "a b c"), (2, "c d"), (3, "e")], 1)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_rejects_window_size_zero(spark, remove):
    with pytest.raises(ValueError):
        remove(documents(spark, []), 0)


PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 5), min_size=1, max_size=4), st.integers(1, 6)),
    max_size=12,
)
REPETITIVE_SEQUENCES = PHRASES.map(
    lambda phrases: [word for phrase, repeats in phrases for word in phrase * repeats]
)


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_SEQUENCES, REPETITIVE_SEQUENCES.filter(len), REPETITIVE_SEQUENCES)
def test_anchor_depends_only_on_window_contents(prefix, window, suffix):
    _, expected_ids = anchors(mix64(np.array(window)), len(window))
    segment_starts, anchor_ids = anchors(
        mix64(np.array(prefix + window + suffix)), len(window)
    )
    assert (
        anchor_ids[find_segment_indices(segment_starts, len(prefix))] == expected_ids[0]
    )


def test_anchors_are_independent_of_scan_size(monkeypatch):
    word_hashes = mix64(np.random.default_rng(0).integers(0, 50, 2000))
    expected = anchors(word_hashes, 35)
    monkeypatch.setattr("cardsieve.llm.recompression._WINDOWS_PER_SCAN", 50)
    assert all(map(np.array_equal, anchors(word_hashes, 35), expected))


def test_symbols_map_to_one_phrase_and_grow_across_steps():
    words = np.random.default_rng(0).integers(0, 4, 3000)
    steps = list(recompress(mix64(words)))
    phrase_by_symbol = {}
    for symbols in steps:
        for symbol_id, start, end in zip(
            symbols.names, symbols.starts, symbols.ends, strict=True
        ):
            assert phrase_by_symbol.setdefault(
                symbol_id, tuple(words[start:end])
            ) == tuple(words[start:end])
    assert (steps[-1].ends - steps[-1].starts).mean() > 10


def test_minimizer_depends_only_on_window_contents():
    data = prose(0, 12_000).encode() + b"z" * 300
    segment_starts, positions = find_minimizers(data, 100, 30)
    for start in [*range(0, len(data) - 99, 97), *range(32_760, 32_776)]:
        assert (
            positions[find_segment_indices(segment_starts, start)] - start
            == find_minimizers(data[start : start + 100], 100, 30)[1][0]
        )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE_SEQUENCES.filter(len), st.integers(1, 12), REPETITIVE_SEQUENCES)
def test_sorted_ranges_concatenate_to_suffix_array(pattern, repeats, separator):
    data = bytes(pattern * repeats + separator + pattern * repeats)
    ranges = SuffixSorter(data).sorted_ranges(np.arange(len(data)), size=64)
    assert np.concatenate(list(ranges)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_range_size_is_bounded_for_single_repeated_byte():
    assert (
        max(
            map(
                len,
                SuffixSorter(b"a" * 50_000).sorted_ranges(np.arange(50_000), size=1024),
            )
        )
        < 3000
    )
