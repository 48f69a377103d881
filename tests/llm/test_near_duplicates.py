"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cardsieve.llm import near_duplicates
from cardsieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    count_rows_by,
    documents,
    replace_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text: str | None, width: int) -> set:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links(rows: list[tuple], similarity: SimilarityConfig) -> dict[tuple, tuple]:
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    sizes = {
        (a, b): (overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
        if overlap
    }
    return {
        pair: (overlap, union)
        for pair, (overlap, union) in sizes.items()
        if overlap >= similarity.threshold * union
    }


def components(rows: list[tuple], similarity: SimilarityConfig) -> Counter:
    groups = list(range(len(rows)))
    for a, b in links(rows, similarity):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    non_null_members = [
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups, strict=True)
        if doc_id is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(non_null_members, reverse=True)
    }
    return Counter(
        (doc_id, len(shingles(text, similarity.width)), min_id_by_group.get(group))
        for (doc_id, text), group in zip(rows, groups, strict=True)
    )


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate chains of edited, truncated and extended copies, with many pairs on either side of the threshold."""
    rng, texts = random.Random(seed), []
    for size in (6, 9, 14, 20, 30, 45, 70, 100, 160, 250):
        variants = [prose(size, size)]
        for variant_id in range(32):
            words = rng.choice(variants).split()
            text = " ".join(words[rng.randrange(len(words) // 4 + 1) :])
            text = f"{text} {prose((size, variant_id), rng.randrange(size // 4 + 1))}"
            variants.append(
                replace_words(
                    text,
                    rng.sample(range(size), rng.randrange(size // 40 + 1)),
                    variant_id,
                )
            )
        texts += variants
    return list(enumerate(rng.sample(texts, len(texts))))


SIMILARITY_CONFIGS = [
    SimilarityConfig(),
    SimilarityConfig(Fraction(1, 2), width=2),
    SimilarityConfig(Fraction(9, 10), width=1),
]


@pytest.mark.parametrize("similarity", SIMILARITY_CONFIGS)
def test_similar_pairs_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows(seed=1)
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), similarity)
    digests = {row.doc_id: row.digest for row in members_df.collect()}
    expected = {
        (frozenset((digests[a], digests[b])), *sizes)
        for (a, b), sizes in links(rows, similarity).items()
        if sizes[0] < sizes[1]
    }
    assert Counter(
        (frozenset(row[:2]), *row[2:]) for row in pairs_df.collect()
    ) == Counter(expected)
    assert len(expected) > 30


@pytest.mark.parametrize("trial_segments", [0, 24])
def test_components_are_independent_of_trial_segment_count(
    spark, monkeypatch, trial_segments
):
    monkeypatch.setattr(near_duplicates, "_TRIAL_SEGMENTS", trial_segments)
    rows = make_near_duplicate_rows(seed=2)
    assert count_rows_by(
        find_near_duplicate_components(documents(spark, rows)), *RESULT_COLUMNS
    ) == components(rows, SimilarityConfig())


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    at_threshold = prose("tied", 104).split()
    below_threshold = prose("below", 104).split()
    texts = [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]]
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts, 20)
    ]
    actual = count_rows_by(
        find_near_duplicate_components(
            with_conflicting_columns(documents(spark, rows))
        ),
        *RESULT_COLUMNS,
    )
    assert actual == components(rows, SimilarityConfig())
    assert actual[21, 75, 20] == actual[23, 74, 23] == 1


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    rows = [
        (doc_id, replace_words(prose("original", 120), [doc_id % 120], doc_id))
        for doc_id in range(1500)
    ]
    assert count_rows_by(
        find_near_duplicate_components(documents(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(pair_counts) < 20 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected_rows = [
        (2, replace_words(text, [9], 0)),
        (5, ""),
        (6, ""),
        (7, None),
        (None, other_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*expected_rows, *expected_rows, (3, text), (None, text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows_by(deduplicated_df, "doc_id", "text", "key") == Counter(
        (*row, "mine") for row in expected_rows
    )


def test_rejects_inexact_float_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(0.8)
