"""Tests for exact deduplication, checked against an in-memory grouping by text."""

import re
from collections import Counter, defaultdict

import pytest

from cardsieve.llm.exact_duplicates import group_exact_duplicates
from cardsieve.operators import joins
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("sieve_words", [1, joins.SIEVE_WORDS])
def test_groups_edge_case_rows_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    long_text = make_edge_case_rows()[-1][1]
    rows = [
        *make_edge_case_rows(),
        (20, long_text.replace(" ", "\t ")),
        (21, long_text[:-1] + "?"),
        (22, " "),
        (23, "one "),
        (None, "one"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    groups = [
        (min(set(ids) - {None}, default=None), ids) for ids in ids_by_text.values()
    ]
    expected = Counter(
        (doc_id, min_id, len(ids), doc_id == min_id, "mine")
        for min_id, ids in groups
        for doc_id in ids
    )
    grouped_df = group_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert (
        count_rows_by(grouped_df, "doc_id", "keep_id", "group_size", "kept", "length")
        == expected
    )


def test_resolves_each_text_with_cheapest_sufficient_check(spark):
    grouped_df = group_exact_duplicates(
        documents(spark, list(enumerate(["a", "xyz", "abc", "abd"]))), prefix_bytes=2
    )
    assert set(count_rows_by(grouped_df, "doc_id", "settled_by")) == set(
        enumerate(["length", "prefix", "content", "content"])
    )
