"""Exact deduplication in stages: by length, then by prefix hash, then by full content hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import pack_rows, store, unpack_rows
from cardsieve.operators.joins import lookup_join, with_bloom_match

# Runs of ASCII whitespace, other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def group_exact_duplicates(docs_df: DataFrame, *, prefix_bytes: int = 64) -> DataFrame:
    """Group rows with identical text after `normalize_whitespace`, and mark each group's lowest `doc_id` as kept.

    A document is unique if its length is unique, or if its first `prefix_bytes` are unique for that length. Only the
    remaining candidates are hashed in full, with SHA-256, in a second scan. The text itself is never shuffled.

    The result drops `text` and adds `keep_id`, `group_size`, `kept` and `settled_by` ("length", "prefix" or
    "content"), replacing any columns with the same name. Null text is treated as empty, and documents are never
    truncated. A null id is chosen only if the group has no other id. Duplicate rows all count towards `group_size`
    and get the same result. Empty input produces empty output.
    """
    df = pack_rows(
        docs_df,
        doc_id=F.col("doc_id"),
        content=normalize_whitespace("text").cast("binary"),
    ).select(
        F.col("row").dropFields("text").alias("row"),
        "doc_id",
        "content",
        F.length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix"),
    )
    prefixes_df = store(
        df.groupBy("length", "prefix").agg(F.count("*").alias("same_prefix"))
    )
    lengths_df = (
        prefixes_df.groupBy("length")
        .agg(F.sum("same_prefix").alias("same_length"))
        .where("same_length > 1")
    )
    candidates_df = lookup_join(prefixes_df, lengths_df, ["length"]).drop("same_length")

    # A Bloom filter false positive only costs an unnecessary hash.
    df = with_bloom_match(
        df, candidates_df.where("same_prefix > 1"), ["length", "prefix"], "passes"
    )
    digest = F.when(F.col("passes"), F.unhex(F.sha2("content", 256))).alias("digest")
    df = store(df.select("row", "doc_id", "length", "prefix", digest))
    groups = df.where(F.col("digest").isNotNull()).groupBy("length", "prefix", "digest")
    groups = groups.agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )

    df = lookup_join(df, candidates_df, ["length", "prefix"], "left")
    df = lookup_join(df, groups, ["length", "prefix", "digest"], "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    prefix_count = F.col("same_prefix")
    result_columns = {
        "keep_id": keep_id,
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": keep_id.eqNullSafe(F.col("doc_id")),
        "settled_by": F.when(prefix_count > 1, "content")
        .when(prefix_count == 1, "prefix")
        .otherwise("length"),
    }
    return unpack_rows(df.withColumns(result_columns), *result_columns)
