"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

from collections import Counter

import corpus_pipeline
from cardsieve.llm.frames import store
from cardsieve.llm.recipe import read_table
from tests.llm.corpora import (
    count_rows_by,
    replace_words,
    insulting,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    question = prose("question", 20)
    texts = {n: (insulting if n % 7 == 0 else prose)(n, 80) for n in range(400)}
    texts |= {
        501: texts[1],
        502: replace_words(texts[2], [40], 0),
        503: f"{prose(503, 50)} {question}",
    }
    texts |= {
        505: None,
        506: "",
        507: prose("long", 50_000),
        None: prose("anonymous", 30),
    }
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(n, int(n % 7 == 0)) for n in range(400)]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[3]], labels=labels, benchmark=[(1, question)]
    )

    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    input_dtypes = docs.dtypes
    id_counts = {"input": count_rows_by(docs, "doc_id")}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, data_dir))
        id_counts[name] = count_rows_by(docs, "doc_id")

    assert id_counts["input"] - id_counts["toxicity"] == Counter(
        (n,) for n in range(0, 400, 7)
    )
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [(3,), (501,), (502,)]
    )
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == Counter(
        [(503,)]
    )
    assert set(id_counts["mixing"]) <= set(id_counts["decontamination"]) - {
        (505,),
        (506,),
    }
    assert 1 < max(id_counts["mixing"].values()) <= 3
    assert id_counts["sharding"] == id_counts["mixing"]
    assert set(count_rows_by(docs, "size", "score", "spans", "row")) == {("mine",) * 4}


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert shards.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "region",
        "rack",
        "shard",
        "slot",
    ]
    assert shards.isEmpty()
