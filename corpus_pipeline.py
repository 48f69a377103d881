"""Pipeline that transforms raw documents into training shards.

Each stage takes the session, the previous stage's output, and the data directory. It handles nulls, empty and long
texts, ties, duplicate rows and empty tables the same way as its underlying operator. Columns that a stage does not
read pass through unchanged, regardless of their names; only the last stage adds columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import decontaminate
from cardsieve.llm.frames import pack_rows, store, unpack_rows
from cardsieve.llm.mixing import mix_sources, word_count
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.recipe import (
    SHARD_TREE,
    read_table,
    assign_source_weights,
    train_toxicity_model,
)
from cardsieve.llm.sharding import assign_shards
from cardsieve.llm.toxicity import score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. If there are no labels, keep all documents."""
    scored_df = score_toxicity(
        pack_rows(docs, text=F.col("text")), train_toxicity_model(docs, sf_dir)
    )
    return unpack_rows(scored_df.where("predicted = 0"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per group of exact and near duplicates. Blank texts match no other text."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document containing a `benchmark` passage, since the text around a question often leaks its answer."""
    flagged_df = decontaminate(
        pack_rows(docs, text=F.col("text")),
        read_table(spark, sf_dir, "benchmark"),
        max_coverage=0,
    )
    return unpack_rows(flagged_df.where("NOT rejected"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source weights. Documents with no words are dropped.

    The document that takes a source to its target size is not truncated.
    """
    sized_df = pack_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    return unpack_rows(
        mix_sources(sized_df.drop("row"), assign_source_weights(docs)).resample(
            sized_df
        )
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `region`, `rack`, `shard` and `slot` columns, overwriting any existing columns with those names."""
    return assign_shards(docs, SHARD_TREE)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
