"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from collections import Counter, defaultdict
from math import ceil

import pytest

from cardsieve.llm.decontamination import decontaminate
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def decontaminate_brute_force(
    rows, items, window=10, item_coverage=1.0, **_
) -> Counter:
    items_by_ngram, phrases = defaultdict(set), set()
    for item_id, text in items:
        words = tokenize(text)
        ngram_size = min(window, ceil(item_coverage * len(words)))
        for start in range(len(words)):
            phrases |= {words[start:end] for end in range(start + 1, len(words) + 1)}
            if start + ngram_size <= len(words):
                items_by_ngram[words[start : start + ngram_size]].add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words, hit_positions, item_ids, longest_match = tokenize(text), set(), set(), 0
        for start in range(len(words)):
            end = start + 1
            while end <= len(words) and words[start:end] in phrases:
                if words[start:end] in items_by_ngram:
                    hit_positions = hit_positions | set(range(start, end))
                    item_ids = item_ids | items_by_ngram[words[start:end]]
                longest_match, end = max(longest_match, end - start), end + 1
        results[
            doc_id,
            len(words),
            len(hit_positions),
            longest_match,
            tuple(sorted(map(str, item_ids - {None}))),
        ] += 1
    return results


def run(spark, rows, items, **options):
    benchmark = with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )
    return decontaminate(
        with_conflicting_columns(documents(spark, rows)), benchmark, **options
    ).collect()


def assert_equals_brute_force(spark, rows, items, **options):
    results = run(spark, rows, items, **options)
    summary = Counter(
        (row.doc_id, row.n_words, row.n_hit, row.longest_match, tuple(row.item_ids))
        for row in results
    )
    assert summary == decontaminate_brute_force(rows, items, **options)
    for row in results:
        hit_positions = {pos for start, end in row.spans for pos in range(start, end)}
        assert list(tokenize(row.clean_text)) == [
            word
            for pos, word in enumerate(tokenize(row.text))
            if pos not in hit_positions
        ]
        assert row.found == row["a.b"] == "mine"


def test_handles_edge_case_documents_and_benchmark_items(spark):
    shared_words = prose("shared", 90).split()
    items = [
        (10, ", ".join(shared_words[5:30])),
        (9, " ".join(shared_words[20:23])),
        (9, "ONE!"),
        (None, "ha ha"),
        (3, None),
    ]
    assert_equals_brute_force(
        spark, make_edge_case_rows(), [*items, (4, "?!"), (5, ""), items[0]]
    )


@pytest.mark.parametrize(
    "options", [{}, {"window": 6, "item_coverage": 0.5}, {"max_block_bytes": 300}]
)
def test_handles_overlapping_matches_with_small_vocabulary(spark, options):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(200))))
        for doc_id in range(120)
    ]
    items = [
        (item_id, "-".join(rng.choices("aBc", k=rng.randrange(4, 25))))
        for item_id in range(30)
    ]
    assert_equals_brute_force(spark, [*rows, rows[0], (None, None)], items, **options)


def test_empty_benchmark_leaves_text_unchanged(spark):
    (row,) = run(spark, [(1, "Left, alone.")], [])
    assert (row.clean_text, row.n_hit, row.rejected) == ("Left, alone.", 0, False)


def test_rejects_text_only_above_coverage_threshold(spark):
    rows = run(
        spark,
        [(1, "So: Red fox, yes."), (2, "Red fox, yes"), (3, "")],
        [(1, "red fox")],
    )
    actual = sorted((row.doc_id, row.clean_text, row.rejected) for row in rows)
    assert actual == [(1, "So: , yes.", False), (2, ", yes", True), (3, "", False)]
