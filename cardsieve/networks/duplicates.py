"""Fuzzy matching of duplicate account holders, allowing for typos and reversed word order in names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import words
from cardsieve.operators.joins import lookup_join
from cardsieve.sources.scratch import materialize


def find_duplicate_holders(accounts: DataFrame) -> DataFrame:
    """Find all account pairs with the same birth date and names within edit distance 1, as is or with words reversed.

    A placeholder birth date can cover a large share of accounts, so accounts with the same date are not compared
    pairwise. Two names are within one edit only if deleting at most one character from each makes them
    equal. Joining on these deletion variants therefore finds every match with few false candidates.
    """
    name_words = words(F.lower("name"))
    normalized = accounts.select(
        "account_number",
        "dob",
        F.array_join(name_words, " ").alias("name"),
        F.array_join(F.reverse(name_words), " ").alias("turned"),
    ).where((F.col("name") != "") & (F.col("dob") != ""))
    distinct_names = materialize(
        normalized.groupBy("dob", "name", "turned").agg(
            F.min("account_number").alias("id"), F.count("*").alias("holders")
        )
    )
    names_a = distinct_names.select(
        F.col("id").alias("id_a"), "dob", F.col("name").alias("name_a")
    )
    direct_distance = F.levenshtein("name_a", "name")
    reversed_distance = F.levenshtein("name_a", "turned")
    matches = (
        lookup_join(
            lookup_join(_generate_candidate_pairs(distinct_names), names_a, ["id_a"]),
            distinct_names,
            ["id", "dob"],
        )
        .withColumns(
            {
                "name_distance": F.least(direct_distance, reversed_distance),
                "swapped": reversed_distance < direct_distance,
            }
        )
        .where(F.col("name_distance") <= 1)
    )
    holders = normalized.select("dob", "name", "account_number")
    with_account_a = lookup_join(
        matches, holders.toDF("dob", "name_a", "account_a"), ["dob", "name_a"]
    )
    return (
        lookup_join(
            with_account_a, holders.toDF("dob", "name", "account_b"), ["dob", "name"]
        )
        .where(F.col("account_a") < F.col("account_b"))
        .select("account_a", "account_b", "name_distance", "swapped")
    )


def _generate_candidate_pairs(distinct_names: DataFrame) -> DataFrame:
    """Return (`id_a`, `id`) pairs that share a signature, plus self-pairs for names used by multiple accounts."""
    left_signatures = _build_deletion_signatures(
        distinct_names, "name"
    ).withColumnRenamed("id", "id_a")
    # Force a sort-merge join: Spark estimates one signature per name rather than dozens and would broadcast them.
    right_signatures = _build_deletion_signatures(
        distinct_names, "name", "turned"
    ).hint("merge")
    candidates = lookup_join(left_signatures, right_signatures, ["signature"]).select(
        "id_a", "id"
    )
    self_pairs = distinct_names.where(F.col("holders") > 1).select(
        F.col("id").alias("id_a"), "id"
    )
    return (
        candidates.where(F.col("id_a") != F.col("id"))
        .distinct()
        .unionByName(self_pairs)
    )


def _build_deletion_signatures(
    distinct_names: DataFrame, *name_columns: str
) -> DataFrame:
    """Hash the birth date with each of `name_columns`, both unchanged and with each single character deleted."""
    position = F.col("position")
    deletion_variant = F.concat(
        F.left("form", position), F.substr("form", position + 2)
    )
    return (
        distinct_names.withColumn("form", F.explode(F.array(*name_columns)))
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length("form"))))
        .select("id", F.xxhash64("dob", deletion_variant).alias("signature"))
    )
