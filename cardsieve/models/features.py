"""Point-in-time categorical features from a transaction and its account's history, with no look-ahead leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import seconds_between
from cardsieve.operators.joins import lookup_join_one
from cardsieve.operators.ordered import (
    OrderedGroups,
    latest,
    lag_struct,
    running_count,
    running_sum,
)
from cardsieve.rules.screening import is_out_of_state, holders
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize

TINY_AMOUNT = 2
LARGE_AMOUNT = 100
NIGHT_END_HOUR = 6

CATEGORICAL_FEATURES = [
    "kind",
    "category",
    "size",
    "size_for_account",
    "hour",
    "pace",
    "since_tiny",
    "history",
    "place",
    "place_and_pace",
    "place_and_size",
    "night_habit",
]


def log_amount() -> Column:
    """Return ln(1 + |amount|), which reduces the skew of the amount distribution."""
    return F.log1p(F.abs(F.col("transaction_amount").cast("double")))


def is_night() -> Column:
    """Return whether the transaction occurred before 06:00."""
    return F.hour("transaction_datetime") < NIGHT_END_HOUR


def log_seconds_since(start_time: Column) -> Column:
    """Return the seconds from `start_time` to the transaction, binned on a log scale."""
    return F.floor(F.log1p(seconds_between(start_time, F.col("transaction_datetime"))))


def with_out_of_state_flag(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `away`, the location rule's verdict, which is null where the home state is unknown."""
    home_states = holders(accounts).drop("name")
    return lookup_join_one(transactions, home_states, ACCOUNT_KEY, "left").withColumn(
        "away", is_out_of_state()
    )


def build_transaction_features(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each transaction's key, timestamp and `CATEGORICAL_FEATURES` (non-null, low-cardinality strings)."""
    input_columns = [
        "transaction_amount",
        "transaction_type",
        "merchant_category",
        "away",
    ]
    df = materialize(
        with_out_of_state_flag(transactions, accounts).select(
            *ACCOUNT_KEY, *TIME_ORDER, *input_columns
        )
    )
    out_of_state = F.col("away")
    transaction_count = F.col("seen")
    # Scale to integer thousandths so the running sum is the same regardless of partitioning.
    scaled_log_amount = F.rint(log_amount() * 1000).cast("long")
    timeline = OrderedGroups.of(df, ACCOUNT_KEY, TIME_ORDER).add(
        before=lag_struct("transaction_datetime"),
        tiny_at=latest(
            F.when(
                F.col("transaction_amount") <= TINY_AMOUNT,
                F.col("transaction_datetime"),
            )
        ),
        seen=running_count(),
        seen_away=running_count(out_of_state),
        seen_at_night=running_count(is_night()),
        size_sum=running_sum(scaled_log_amount),
    )
    time_gap_bin = log_seconds_since(F.col("before.transaction_datetime"))
    feature_parts = {
        "kind": [F.col("transaction_type")],
        "category": [F.col("merchant_category")],
        "size": [F.floor(scaled_log_amount / 500)],
        "size_for_account": [
            F.floor((scaled_log_amount - F.col("size_sum") / transaction_count) / 500)
        ],
        "hour": [F.hour("transaction_datetime")],
        "pace": [time_gap_bin],
        "since_tiny": [log_seconds_since(F.col("tiny_at"))],
        "history": [F.floor(F.log(transaction_count))],
        "place": [out_of_state, F.floor(F.col("seen_away") * 5 / transaction_count)],
        "place_and_pace": [out_of_state, F.floor(time_gap_bin / 2)],
        "place_and_size": [out_of_state, F.floor(scaled_log_amount / 1000)],
        "night_habit": [
            is_night(),
            F.floor(F.col("seen_at_night") * 5 / transaction_count),
        ],
    }
    feature_columns = (
        F.concat_ws("/", *feature_parts[name]).alias(name)
        for name in CATEGORICAL_FEATURES
    )
    return timeline.rows.select(
        *TRANSACTION_KEY, "transaction_datetime", *feature_columns
    )
