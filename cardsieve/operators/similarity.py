"""An exact Jaccard set similarity join that avoids collecting sets and pairing all sets that share an item.

The filters come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), and
Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020). None of
them produces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordered import OrderedGroups, running_count
from cardsieve.sources.scratch import materialize


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs `set_a` < `set_b` that meet the Jaccard `threshold`, with `shared_count` and `similarity`.

    `members` has one or more rows per `set` and `item`. Identical sets are deduplicated by a 128-bit
    fingerprint before the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(members.select("set", "item").distinct())
    item_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash("item"))
    signature_columns = {
        "size": F.count("*"),
        "bitmap": F.bit_xor(item_bit),
        "print_1": F.bit_xor(F.xxhash64(F.lit(1), "item")),
        "print_2": F.bit_xor(F.xxhash64(F.lit(2), "item")),
    }
    sets = members.groupBy("set").agg(
        *(column.alias(name) for name, column in signature_columns.items())
    )
    sets = sets.where(F.col("size") >= min_size)
    representatives = sets.groupBy(*signature_columns).agg(F.min("set").alias("model"))
    sets = materialize(
        lookup_join(sets, representatives, list(signature_columns)).select(
            "set", "model", "size", "bitmap"
        )
    )

    distinct_sets = sets.where(F.col("set") == F.col("model")).drop("model")
    similar_pairs = _verify_candidate_pairs(
        _find_candidate_pairs(members, distinct_sets, threshold), members, threshold
    )
    duplicated_sets = (
        sets.where(F.col("set") != F.col("model")).select("model", "size").distinct()
    )
    pairs = similar_pairs.union(
        duplicated_sets.select("model", "model", "size", F.lit(1.0))
    )
    for side in ("small", "large"):
        pairs = lookup_join(
            pairs,
            sets.select(F.col("model").alias(side), F.col("set").alias(f"{side}_set")),
            [side],
        )
    small = F.col("small_set")
    large = F.col("large_set")
    return pairs.where((F.col("small") != F.col("large")) | (small < large)).select(
        F.least(small, large).alias("set_a"),
        F.greatest(small, large).alias("set_b"),
        "shared_count",
        "similarity",
    )


def _find_candidate_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (`small`, `large`) set pairs that pass the prefix, positional and bitmap filters.

    Items are ordered by ascending frequency. Both sets need enough items from their first shared item onward
    to reach the threshold, so frequent items, which sort last, generate no candidates.
    """
    numerator, denominator = threshold.as_integer_ratio()
    items = lookup_join(members, sets, ["set"])
    items = materialize(
        lookup_join(
            items, items.groupBy("item").agg(F.count("*").alias("users")), ["item"]
        )
    )
    ranked = (
        OrderedGroups.of(items, ["set"], ["users", "item"])
        .add(position=running_count())
        .rows
    )
    size, suffix_length = F.col("size"), F.col("rest")
    prefixes = materialize(
        ranked.withColumn("rest", size - F.col("position") + 1)
        .where(suffix_length * denominator >= size * numerator)
        .select("item", "set", size, "bitmap", suffix_length)
    )

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        return df.toDF("item", side, f"{side}_size", f"{side}_bitmap", f"{side}_rest")

    small_prefixes = rename_for_side(
        prefixes.where(_meets_threshold(suffix_length, size * 2, threshold)), "small"
    )
    total_size = F.col("small_size") + F.col("large_size")
    # Each differing bit implies at least one item that is in only one of the sets.
    hamming_distance = F.bit_count(
        F.col("small_bitmap").bitwiseXOR(F.col("large_bitmap"))
    )
    max_overlap = F.least(
        "small_rest", "large_rest", F.shiftright(total_size - hamming_distance, 1)
    )
    return (
        lookup_join(rename_for_side(prefixes, "large"), small_prefixes, ["item"])
        .where(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .where(_meets_threshold(max_overlap, total_size, threshold))
        .select("small", "large", total_size.alias("sizes"))
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    small_items = lookup_join(
        candidates, members.withColumnRenamed("set", "small"), ["small"]
    )
    shared_items = lookup_join(
        small_items,
        members.withColumnRenamed("set", "large"),
        ["large", "item"],
        "left_semi",
    )
    overlap = F.col("shared_count")
    total_size = F.col("sizes")
    return (
        shared_items.groupBy("small", "large", total_size)
        .agg(F.count("*").alias("shared_count"))
        .where(_meets_threshold(overlap, total_size, threshold))
        .select(
            "small",
            "large",
            overlap,
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard `threshold`, given their `overlap` and the sum of their sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
