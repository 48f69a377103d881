"""Skew-resistant joins that distribute a hot key across many tasks."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.session import shuffle_partitions
from cardsieve.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. It only affects task balance, never results.
HOT_KEY_SAMPLE_FRACTION = 0.01

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 22


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    strategy: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `fact_df` to `lookup_df`. Each join key column appears once in the result.

    Spark broadcasts `lookup_df` if it is small enough and shuffles both sides otherwise. Adaptive query execution
    (AQE) splits a skewed partition only if both sides come directly from a shuffle and no later step reuses their
    partitioning. Joining rows to their own aggregate, or joining twice on one key, breaks these conditions
    and leaves a hot key in one task. Adding a hash of the key to the join condition gives the join its own
    partitioning, so the conditions always hold.

    If the session configuration prevents AQE from splitting partitions, hot keys are salted instead. Detecting
    them costs an extra pass over `fact_df`.

    `how` is "inner", "left", "left_semi" or "left_anti". `strategy` is a join hint for `lookup_df`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    fact_keys = [F.col(key) for key in keys]
    lookup_keys = [F.col(name) for name in key_aliases.values()]
    conditions = [
        a.eqNullSafe(b) if match_nulls else a == b
        for a, b in zip(fact_keys, lookup_keys, strict=True)
    ]
    # Consecutive joins have different columns, so they get different seeds.
    seed = F.lit(zlib.crc32(repr((fact_df.columns, lookup_df.columns)).encode()))
    fact_hash = F.hash(seed, *fact_keys)
    lookup_hash = F.hash(
        seed,
        *(
            F.col(name).try_cast(fact_df.schema[key].dataType)
            for key, name in key_aliases.items()
        ),
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)

    if not _aqe_handles_skew(fact_df.sparkSession):
        hot_keys = _find_hot_key_hashes(fact_df, fact_hash)
        num_salts = F.coalesce("_spread", F.lit(1))
        fact_df = _with_salt(
            fact_df,
            fact_hash,
            hot_keys,
            F.pmod(F.spark_partition_id(), num_salts).alias("_salt"),
        )
        lookup_df = _with_salt(
            lookup_df,
            lookup_hash,
            hot_keys,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_lookup_salt"),
        )
        conditions.append(F.col("_salt") == F.col("_lookup_salt"))
    if strategy:
        lookup_df = lookup_df.hint(strategy)
    return fact_df.join(lookup_df, [*conditions, fact_hash == lookup_hash], how).drop(
        *key_aliases.values(), "_salt", "_lookup_salt"
    )


def lookup_join_one(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` against a `lookup_df` with about one row per key, without sorting `fact_df`.

    A sort would buffer all rows of a hot key in one task. When Spark cannot broadcast, a shuffle hash join
    is used instead, so each partition of `lookup_df` must fit in memory.
    """
    can_broadcast = _fits_broadcast(lookup_df) or (
        how == "inner" and _fits_broadcast(fact_df)
    )
    return lookup_join(
        fact_df,
        lookup_df,
        keys,
        how,
        strategy=None if can_broadcast else "shuffle_hash",
    )


def with_bloom_match(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column that flags rows whose key may be in `keys_df`, without shuffling `df`.

    The Bloom filter has a bounded size, so it is always broadcast. There are no false negatives. The false positive
    rate is about 3% at 30 million keys and rises beyond that. The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 18, {SIEVE_WORDS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.withColumn(
        name, F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    ).drop("_word", "_bits")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in `keys_df`, plus some false positives. `df` is scanned but not shuffled."""
    return (
        with_bloom_match(df, keys_df, keys, "_passes").where("_passes").drop("_passes")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against `keys_df`. Each part scans `df` once."""
    flagged = with_bloom_match(df, keys_df, keys, "_passes")
    return flagged.where("_passes").drop("_passes"), flagged.where("NOT _passes").drop(
        "_passes"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is in `keys_df`. Few others are shuffled, even without a broadcast join."""
    return lookup_join(
        bloom_filter_by_keys(df, keys_df, keys),
        keys_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def bloom_anti_join(
    df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of `df` whose key is not in the much larger `large_df`, which is scanned but not shuffled."""
    return df.join(
        bloom_filter_by_keys(large_df.select(*keys), df, keys), list(keys), "left_anti"
    ).select(*df.columns)


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _aqe_handles_skew(spark: SparkSession) -> bool:
    """Check whether AQE skew join handling is enabled and has accurate partition sizes.

    By default, a shuffle with very many partitions reports one average size for nearly all of them.
    """
    get_conf = spark.conf.get
    skew_join_enabled = all(
        get_conf(f"spark.sql.adaptive.{flag}").lower() == "true"
        for flag in ("enabled", "skewJoin.enabled")
    )
    reports_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    max_accurate_partitions = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    return skew_join_enabled and (
        reports_skewed_blocks or shuffle_partitions(spark) <= max_accurate_partitions
    )


def _find_hot_key_hashes(fact_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the `_hash` and salt count (`_spread`) of each key with more rows than an average partition.

    There are fewer such keys than partitions. The result is materialized so both join sides see the same hot keys.
    """
    num_partitions = shuffle_partitions(fact_df.sparkSession)
    # The rollup adds a grand total row, which sorts first.
    counts = (
        fact_df.select(key_hash.alias("_hash"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup("_hash")
        .count()
    )
    top_counts = counts.orderBy(F.desc("count")).limit(num_partitions + 1)
    rows_per_partition = F.max("count").over(Window.partitionBy()) / num_partitions
    num_salts = F.ceil(F.col("count") / rows_per_partition).cast("int").alias("_spread")
    return materialize(
        top_counts.select("_hash", num_salts).where(F.col("_spread") > 1)
    )


def _with_salt(
    df: DataFrame, key_hash: Column, hot_keys: DataFrame, salt: Column
) -> DataFrame:
    return df.join(F.broadcast(hot_keys), key_hash == F.col("_hash"), "left").select(
        *df.columns, salt
    )
