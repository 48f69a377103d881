"""Predefined corpus jobs. Each takes a SparkSession and a directory containing its tables as `<name>.parquet`.

Jobs return one row per document, with digests instead of full texts, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.decontamination import decontaminate
from cardsieve.llm.exact_duplicates import group_exact_duplicates, normalize_whitespace
from cardsieve.llm.frames import store
from cardsieve.llm.mixing import mix_sources, word_count
from cardsieve.llm.near_duplicates import find_near_duplicate_components
from cardsieve.llm.recipe import (
    SHARD_TREE,
    is_held_out,
    read_table,
    assign_source_weights,
    train_toxicity_model,
)
from cardsieve.llm.recompression import remove_repeated_words
from cardsieve.llm.sharding import assign_shards
from cardsieve.llm.suffix_arrays import remove_repeated_bytes
from cardsieve.llm.toxicity import score_toxicity
from cardsieve.llm.warc import read_warc, write_warc
from cardsieve.operators.joins import lookup_join
from cardsieve.sources.scratch import new_folder


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, or by a full match of a shorter item."""
    overlaps = decontaminate(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once in the corpus."""
    cleaned = remove_repeated_words(_read_texts(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once in the corpus."""
    cleaned = remove_repeated_bytes(_read_texts(spark, data_dir), length=400)
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_length("spans").alias("n_spans"),
        digest,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same whitespace-normalized text."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalize_whitespace("text"), 256)
    )
    return group_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_components(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with at most three epochs per source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = mix_sources(docs, assign_source_weights(docs), budget=1.0, max_epochs=3)
    return mix_plan.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with payload deduplication, then read them back and summarize each record."""
    archive_dir = new_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    response_id = F.coalesce("refers_to", "record_id").alias("holder")
    records = store(
        read_warc(spark, archive_dir)
        .withColumns(payload_cols)
        .select("page_id", "record_type", response_id, *payload_cols)
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.where(~is_revisit)
        .select("holder", F.col("page_id").alias("original"), *payload_cols)
        .distinct()
    )
    resolved = lookup_join(records.drop(*payload_cols), responses, ["holder"], "left")
    refers_to = F.when(is_revisit, F.col("original")).alias("refers_to")
    return resolved.select("page_id", *payload_cols, "record_type", refers_to)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards based only on its key, and report its shard after a 17th is added."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    sharded = assign_shards(
        _read_texts(spark, data_dir).select("doc_id", size, checksum), SHARD_TREE
    )
    rebalanced_shard = (
        SHARD_TREE.with_shard().place(F.col("doc_id"))["shard"].alias("grown_shard")
    )
    strategy = F.lit("key").alias("law")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        rebalanced_shard,
        "region",
        "rack",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_length(array_col: str) -> Column:
    return F.size(array_col).cast("long")
