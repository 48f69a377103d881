"""Data quality audits for delivered files and the tables loaded from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.fields import clean_field, split_fields
from cardsieve.functions.transactions import is_debit
from cardsieve.loading.validation import BLANK, CheckedLines, Feed, is_header
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import first_per_key
from cardsieve.operators.ordered import OrderedGroups, lag_struct
from cardsieve.schemas import (
    ACCOUNT_KEY,
    LOAD_ORDER,
    TOTAL,
    TRANSACTION_KEY,
    TRANSACTIONS,
)
from cardsieve.sources.scratch import materialize

# Transaction amount bin edges for the drift metric.
DRIFT_BIN_EDGES = (10, 25, 50, 100, 250, 1000)


def reconcile_load(
    checked: CheckedLines, amount_column: str | None = None
) -> DataFrame:
    """Reconcile each file's line count into skipped, invalid, duplicate and loaded lines.

    `loaded_amount` sums `amount_column` over the loaded lines, for comparison with the sender's control total.
    """
    feed, reason = checked.feed, F.col("reason")
    amount = F.col(amount_column) if amount_column else F.lit(0)
    lines = materialize(
        checked.lines.select(*feed.key, *LOAD_ORDER, reason, amount.alias("amount"))
    )
    is_skipped = is_header() | reason.eqNullSafe(BLANK)
    is_valid = ~is_skipped & reason.isNull()
    line_counts = lines.groupBy("file_id").agg(
        F.count("*").alias("total_lines"),
        F.count_if(is_skipped).alias("skipped_lines"),
        F.count_if(~is_skipped & reason.isNotNull()).alias("invalid_lines"),
        F.count_if(is_valid).alias("valid_lines"),
    )
    loaded_totals = (
        first_per_key(lines.where(is_valid).drop("reason"), feed.key, LOAD_ORDER)
        .groupBy("file_id")
        .agg(F.count("*").alias("loaded_lines"), F.sum("amount").alias("loaded_amount"))
    )
    return (
        line_counts.join(loaded_totals, "file_id", "left")
        .fillna(0, ["loaded_lines", "loaded_amount"])
        .select(
            F.lit(feed.name).alias("feed"),
            "file_id",
            "total_lines",
            "skipped_lines",
            "invalid_lines",
            (F.col("valid_lines") - F.col("loaded_lines")).alias("duplicate_lines"),
            "loaded_lines",
            (F.col("loaded_amount") if amount_column else F.lit(None))
            .cast(TOTAL)
            .alias("loaded_amount"),
        )
    )


def profile_fields(feed: Feed, lines: DataFrame) -> DataFrame:
    """Count blank, padded and distinct values per field, over all lines that have the expected number of fields."""
    fields, raw, value, occurrences = map(F.col, ("fields", "raw", "value", "uses"))
    is_last_field = F.col("field_position") == len(feed.fields) - 1
    value_counts = (
        lines.where(~is_header())
        .select(split_fields(F.col("line"), feed.separator).alias("fields"))
        .select(
            F.posexplode(F.when(F.size(fields) == len(feed.fields), fields)).alias(
                "field_position", "raw"
            )
        )
        .withColumn(
            "raw", F.when(is_last_field, F.rtrim(raw, F.lit("\r"))).otherwise(raw)
        )
        .withColumn("value", clean_field(raw))
        .groupBy("field_position", "value")
        .agg(F.count("*").alias("uses"), F.count_if(raw != value).alias("padded_uses"))
    )
    profile = value_counts.groupBy("field_position").agg(
        F.sum(occurrences).alias("value_count"),
        F.sum(F.when(value == "", occurrences).otherwise(0)).alias("blank_count"),
        F.sum("padded_uses").alias("padded_count"),
        F.count_if(value != "").alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    return profile.select(F.lit(feed.name).alias("feed"), "*")


def find_redelivery_conflicts(
    transactions: DataFrame, checked: CheckedLines
) -> DataFrame:
    """Find valid lines whose values differ from their key's stored row, or from its first line if none is stored."""
    value_columns = [name for name in TRANSACTIONS.names if name not in TRANSACTION_KEY]
    valid_lines = checked.valid().select(*TRANSACTIONS.names, *LOAD_ORDER)
    duplicate_keys = checked.contested_keys(transactions)
    candidate_lines = materialize(
        lookup_join(valid_lines, duplicate_keys, TRANSACTION_KEY)
    )

    def select_baseline(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            *TRANSACTION_KEY,
            F.lit(source).alias("held_in"),
            F.struct(*value_columns).alias("held"),
        )

    table_baseline = select_baseline(
        transactions.join(duplicate_keys, TRANSACTION_KEY, "left_semi"), "table"
    )
    feed_baseline = select_baseline(
        candidate_lines.where(F.col("winner") == F.struct(*LOAD_ORDER)), "feed"
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("held")[name]), name)
            for name in value_columns
        ),
    )
    return (
        lookup_join(
            candidate_lines, table_baseline.unionByName(feed_baseline), TRANSACTION_KEY
        )
        .where(changed_columns != "")
        .select(
            *LOAD_ORDER,
            *TRANSACTION_KEY,
            "held_in",
            changed_columns.alias("changed_columns"),
            F.col("held.transaction_amount").alias("held_amount"),
            F.col("transaction_amount").alias("line_amount"),
        )
    )


def find_resent_files(checked: CheckedLines) -> DataFrame:
    """Return the count and fraction of each file's valid lines whose keys first arrived in each earlier file."""
    key_columns = list(checked.feed.key)
    file_keys = materialize(checked.valid().select(*key_columns, "file_id"))
    file_range_per_key = file_keys.groupBy(*key_columns).agg(
        F.min("file_id").alias("first_file_id"), F.max("file_id").alias("last_file_id")
    )
    resent_counts = (
        lookup_join(
            file_keys,
            file_range_per_key.where(F.col("first_file_id") < F.col("last_file_id")),
            key_columns,
        )
        .where(F.col("first_file_id") < F.col("file_id"))
        .groupBy("file_id", "first_file_id")
        .agg(F.count("*").alias("resent_lines"))
    )
    valid_counts = file_keys.groupBy("file_id").agg(F.count("*").alias("valid_lines"))
    return lookup_join(resent_counts, valid_counts, ["file_id"]).withColumn(
        "resent_share", F.col("resent_lines") / F.col("valid_lines")
    )


def find_tran_number_gaps(transactions: DataFrame) -> DataFrame:
    """Find the ranges of missing transaction numbers between each account's lowest and highest."""
    ordered_numbers = OrderedGroups.of(
        transactions.select(*TRANSACTION_KEY), ACCOUNT_KEY, ["tran_number"]
    )
    previous = F.col("before.tran_number")
    current = F.col("tran_number")
    return (
        ordered_numbers.add(before=lag_struct("tran_number"))
        .rows.where(previous + 1 < current)
        .select(
            "account_number",
            (previous + 1).alias("first_missing"),
            (current - 1).alias("last_missing"),
            (current - (previous + 1)).alias("missing_count"),
        )
    )


def compute_amount_drift(history: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of new versus historical debit amounts per merchant category.

    Bin counts use add-one (Laplace) smoothing, so the index stays finite when a bin is empty.
    """
    bins = range(len(DRIFT_BIN_EDGES) + 1)
    bin_index = sum(
        (F.col("transaction_amount") >= edge).cast("int") for edge in DRIFT_BIN_EDGES
    )

    def compute_distribution(transactions: DataFrame, label: str) -> DataFrame:
        debits = transactions.where(
            is_debit() & F.isnotnull("merchant_category")
        ).withColumn("band", bin_index)
        smoothed = [
            (F.count_if(F.col("band") == index) + 1) / (F.count("*") + len(bins))
            for index in bins
        ]
        return debits.groupBy("merchant_category").agg(
            F.count("*").alias(f"{label}_count"), F.array(*smoothed).alias(label)
        )

    old, new = F.col("old"), F.col("new")
    psi_terms = (
        (new[index] - old[index]) * F.log(new[index] / old[index]) for index in bins
    )
    return (
        compute_distribution(history, "old")
        .join(compute_distribution(new_transactions, "new"), "merchant_category")
        .select(
            "merchant_category",
            "old_count",
            "new_count",
            sum(psi_terms).alias("stability_index"),
        )
    )
