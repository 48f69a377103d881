"""Tests for the built-in corpus queries on realistic and empty tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from cardsieve.llm import queries
from cardsieve.reference_sql import reference_sql
from tests.llm.corpora import SCHEMAS, write_corpus
from tests.llm.test_repeats import remove_repeats_brute_force

QUERIES_WITH_REFERENCE_SQL = [
    queries.benchmark_overlap,
    queries.repeated_word_removal,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.page_archive,
]
QUERIES_WITHOUT_REFERENCE_SQL = [
    queries.repeated_byte_removal,
    queries.source_mix,
    queries.document_shards,
    queries.toxicity_scores,
]


def table(data_dir: str, name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


def assert_same_rows(result, data_dir: str, statement: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), sample_dir, reference_sql(query.__name__)
    )


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL + QUERIES_WITHOUT_REFERENCE_SQL
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_repeated_byte_removal_matches_brute_force(spark, sample_dir):
    docs = table(sample_dir, "documents")
    texts = [doc["text"].encode() for doc in docs.values()]
    expected = {
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            sha256(bytes(deduplicated)).hexdigest(),
        )
        for doc_id, text, (deduplicated, spans) in zip(
            docs, texts, remove_repeats_brute_force(texts, 400), strict=True
        )
    }
    assert (
        set(map(tuple, queries.repeated_byte_removal(spark, sample_dir).collect()))
        == expected
    )


def test_source_mix_meets_targets_proportional_to_weights(spark, sample_dir):
    docs = table(sample_dir, "documents")
    sampled_tokens = Counter()
    targets = {}
    sizes = {}
    for row in queries.source_mix(spark, sample_dir).collect():
        doc = docs.pop(row.doc_id)
        assert (
            row.size == len(doc["text"].encode().split())
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_tokens[doc["source"]] += row.taken
        targets[doc["source"]], sizes[doc["source"]] = row.target, row.source_size
    assert not docs
    assert sampled_tokens == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(targets))}
    scale = max(targets[source] / weights[source] for source in targets)
    assert targets == pytest.approx(
        {source: min(scale * weights[source], 3 * sizes[source]) for source in targets}
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark, sample_dir):
    docs = table(sample_dir, "documents")
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    assert sorted(row[:4] for row in rows) == sorted(
        (i, len(t) + 1, zlib.crc32(t), "key") for i, t in texts.items()
    )
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_held_out_toxic_documents_rank_above_clean_documents(spark, sample_dir):
    labels = table(sample_dir, "labels")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    holdout = [
        (labels[row.doc_id]["toxic"], row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    concordant = [
        toxic_score > clean_score
        for toxic, toxic_score in holdout
        if toxic
        for other_toxic, clean_score in holdout
        if not other_toxic
    ]
    assert sum(concordant) / len(concordant) > 0.85
