"""Refinements of the location rule that tell moves, journeys and data errors from misuse."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import seconds_between
from cardsieve.functions.text import (
    collate_case_accent_insensitive,
    upper_without_accents,
    states_differ,
)
from cardsieve.functions.transactions import sum_amounts, is_debit, is_timed
from cardsieve.operators.as_of import as_of_join
from cardsieve.operators.joins import lookup_join, lookup_join_one
from cardsieve.operators.ordered import OrderedGroups, lag_struct, running_count
from cardsieve.rules.screening import is_out_of_state, holders, with_holders
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize


def mismatches_as_of(transactions: DataFrame, state_history: DataFrame) -> DataFrame:
    """The location rule with the home state in force when each transaction happened."""
    periods = state_history.select(
        *ACCOUNT_KEY, "valid_from", F.col("state").alias("home_state")
    )
    timestamped = transactions.where(is_timed()).select(
        *ACCOUNT_KEY, *TIME_ORDER, "merchant_state"
    )
    return (
        as_of_join(timestamped, periods, ACCOUNT_KEY, TIME_ORDER, "valid_from")
        .where(is_out_of_state())
        .select(
            *TRANSACTION_KEY,
            "transaction_datetime",
            F.col("home_state").alias("expected_state"),
            F.col("merchant_state").alias("actual_state"),
        )
    )


def mismatches_with_inferred_home(
    transactions: DataFrame,
    accounts: DataFrame,
    states: DataFrame,
    min_transactions: int = 5,
) -> DataFrame:
    """The location rule for accounts without a home state, whose home is where over half their transactions are."""
    accounts_with_state = accounts.where(F.isnotnull("state")).select(*ACCOUNT_KEY)
    unmatched_transactions = materialize(
        lookup_join_one(
            transactions, accounts_with_state, ACCOUNT_KEY, "left_anti"
        ).select(*TRANSACTION_KEY, "merchant_state", "transaction_amount")
    )
    inferred_states = (
        _most_frequent_states(unmatched_transactions, states)
        .where(
            (F.col("count") >= min_transactions)
            & (F.col("likely_count") * 2 > F.col("count"))
        )
        .select(*ACCOUNT_KEY, "likely_state")
    )
    is_mismatch = states_differ(F.col("merchant_state"), F.col("likely_state"))
    return lookup_join_one(unmatched_transactions, inferred_states, ACCOUNT_KEY).where(
        is_mismatch
    )


def new_state_alerts(
    transactions: DataFrame, accounts: DataFrame, window: timedelta = timedelta(days=90)
) -> DataFrame:
    """Return location alerts for states the account has not used within `window`, suppressing repeat alerts."""
    alerts = with_holders(transactions.where(is_timed()), accounts).where(
        is_out_of_state()
    )
    normalized_state = upper_without_accents(F.col("merchant_state")).alias(
        "merchant_state"
    )
    visits = materialize(
        alerts.select(*ACCOUNT_KEY, *TIME_ORDER, normalized_state, "transaction_amount")
    )
    time = F.col("transaction_datetime")
    last_visit = F.col("before.transaction_datetime")
    return (
        OrderedGroups.of(visits, [*ACCOUNT_KEY, "merchant_state"], TIME_ORDER)
        .add(before=lag_struct(time))
        .rows.where(last_visit.isNull() | (time - last_visit > F.lit(window)))
        .select(
            *TRANSACTION_KEY,
            time,
            "merchant_state",
            "transaction_amount",
            last_visit.alias("last_visit_at"),
        )
    )


def mismatch_grades(
    transactions: DataFrame, accounts: DataFrame, states: DataFrame
) -> DataFrame:
    """Classify each location alert as an invalid home state, invalid merchant state, neighboring or distant state."""
    alerts = with_holders(transactions, accounts).where(is_out_of_state())
    alerts = alerts.withColumns(
        {name: F.upper(name) for name in ("home_state", "merchant_state")}
    )
    home_ref = states.select(
        F.col("state").alias("home_state"),
        "neighbors",
        F.lit(True).alias("home_exists"),
    )
    merchant_ref = states.select(
        F.col("state").alias("merchant_state"), F.lit(True).alias("place_exists")
    )
    grade = (
        F.when(F.isnull("home_exists"), "bad_home_state")
        .when(F.isnull("place_exists"), "bad_merchant_state")
        .when(_is_neighbor(F.col("neighbors"), F.col("merchant_state")), "neighbor")
        .otherwise("distant")
    )
    joined = lookup_join(
        lookup_join(alerts, home_ref, ["home_state"], "left"),
        merchant_ref,
        ["merchant_state"],
        "left",
    )
    return joined.select(
        *TRANSACTION_KEY,
        "home_state",
        "merchant_state",
        grade.alias("grade"),
        "transaction_amount",
    )


def stale_home_states(
    transactions: DataFrame,
    accounts: DataFrame,
    states: DataFrame,
    window: timedelta = timedelta(days=60),
    min_recent: int = 10,
) -> DataFrame:
    """Find accounts with over 75% of the transactions in their latest `window` of activity in one non-home state."""
    time = F.col("transaction_datetime")
    stats = transactions.groupBy(*ACCOUNT_KEY).agg(
        F.max(time).alias("latest"), F.count(time).alias("timed_count")
    )
    eligible = lookup_join(
        transactions, stats.where(F.col("timed_count") >= min_recent), ACCOUNT_KEY
    )
    return (
        _most_frequent_states(
            eligible.where(time > F.col("latest") - F.lit(window)), states
        )
        .where(
            (F.col("count") >= min_recent)
            & (F.col("likely_count") * 4 > F.col("count") * 3)
        )
        .join(holders(accounts), ACCOUNT_KEY)
        .where(states_differ(F.col("likely_state"), F.col("home_state")))
        .select(
            *ACCOUNT_KEY,
            "home_state",
            "likely_state",
            F.col("count").alias("recent_count"),
            "likely_count",
        )
    )


def rapid_state_changes(
    transactions: DataFrame, states: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect impossible travel: consecutive debits at most `max_gap` apart in valid, non-adjacent states."""
    debits = transactions.where(is_debit() & is_timed())
    locations = debits.select(
        *ACCOUNT_KEY, *TIME_ORDER, F.upper("merchant_state").alias("state")
    )
    timeline = OrderedGroups.of(
        lookup_join(locations, states, ["state"], "left_semi"), ACCOUNT_KEY, TIME_ORDER
    )
    time = F.col("transaction_datetime")
    previous_time = F.col("before.transaction_datetime")
    state_changes = (
        timeline.add(before=lag_struct(*TIME_ORDER, "state"))
        .rows.where(
            (time - previous_time <= F.lit(max_gap))
            & (F.col("state") != F.col("before.state"))
        )
        .select(
            *TRANSACTION_KEY,
            F.col("before.tran_number").alias("previous_tran_number"),
            F.col("before.state").alias("from_state"),
            F.col("state").alias("to_state"),
            seconds_between(previous_time, time).alias("gap_seconds"),
        )
    )
    with_neighbors = lookup_join(
        state_changes, states.withColumnRenamed("state", "from_state"), ["from_state"]
    )
    return with_neighbors.where(
        ~_is_neighbor(F.col("neighbors"), F.col("to_state"))
    ).drop("neighbors")


def out_of_state_trips(
    transactions: DataFrame, accounts: DataFrame, min_transactions: int = 2
) -> DataFrame:
    """Sessionize consecutive location alerts into trips. Only a home-state transaction ends a trip."""
    visits = with_holders(
        transactions.where(is_timed()), accounts.where(F.isnotnull("state"))
    ).select(
        *ACCOUNT_KEY,
        *TIME_ORDER,
        "transaction_amount",
        "merchant_state",
        is_out_of_state().alias("away"),
    )
    timeline = OrderedGroups.of(materialize(visits), ACCOUNT_KEY, TIME_ORDER)
    return (
        timeline.add(times_at_home=running_count(~F.col("away")))
        .rows.where("away")
        .groupBy(*ACCOUNT_KEY, "times_at_home")
        .agg(
            F.min(F.struct(*TIME_ORDER))["tran_number"].alias("first_tran_number"),
            F.min("transaction_datetime").alias("started_at"),
            F.max("transaction_datetime").alias("ended_at"),
            F.count("*").alias("transaction_count"),
            sum_amounts().alias("total_amount"),
            F.count_distinct(
                collate_case_accent_insensitive(F.col("merchant_state"))
            ).alias("state_count"),
        )
        .where(F.col("transaction_count") >= min_transactions)
        .drop("times_at_home")
    )


def _most_frequent_states(transactions: DataFrame, states: DataFrame) -> DataFrame:
    """Return each account's most frequent state, if valid, as `likely_state` with `likely_count` and total `count`."""
    top_states = (
        transactions.groupBy(*ACCOUNT_KEY, F.upper("merchant_state").alias("state"))
        .agg(F.count("*").alias("uses"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max_by("state", "uses").alias("likely_state"),
            F.max("uses").alias("likely_count"),
            F.sum("uses").alias("count"),
        )
    )
    return lookup_join(
        top_states,
        states.select(F.col("state").alias("likely_state")),
        ["likely_state"],
    )


def _is_neighbor(neighbors: Column, state: Column) -> Column:
    return F.coalesce(F.array_contains(neighbors, state), F.lit(False))
