"""Investigator worklists, built from the flagged rows of `rules.screening.screen`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.moments import CentredMoments
from cardsieve.functions.transactions import sum_amounts, cents
from cardsieve.operators.keys import top_n_per_key
from cardsieve.operators.ordered import OrderedGroups, lag_struct, running_count
from cardsieve.rules.screening import ALERT_FLAG_COLUMNS, alert_counts
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize


def combined_alerts(flagged: DataFrame) -> DataFrame:
    """Return each flagged transaction with the rules that fired and, for amount alerts, its z-score."""
    return flagged.select(
        *TRANSACTION_KEY,
        "name",
        "transaction_datetime",
        "transaction_amount",
        "merchant_name",
        "merchant_state",
        *ALERT_FLAG_COLUMNS,
        F.when(
            F.col("amount_alert"), CentredMoments.in_row().deviations_to(cents())
        ).alias("deviations"),
    )


def alert_cases(
    flagged: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sessionize each account's alerts into cases, splitting on gaps over `max_gap`. Null timestamps form case 0."""
    alerts = materialize(
        flagged.select(
            *ACCOUNT_KEY, *TIME_ORDER, "transaction_amount", *ALERT_FLAG_COLUMNS
        )
    )
    event_time = F.col("transaction_datetime")
    prev_time = F.col("before.transaction_datetime")
    is_new_case = event_time.isNotNull() & (
        prev_time.isNull() | (event_time - prev_time > F.lit(max_gap))
    )
    return (
        OrderedGroups.of(alerts, ACCOUNT_KEY, TIME_ORDER)
        .add(before=lag_struct(event_time))
        .add(case_no=running_count(is_new_case))
        .rows.groupBy(*ACCOUNT_KEY, F.col("case_no").cast("int").alias("case_no"))
        .agg(
            F.min(event_time).alias("opened_at"),
            F.max(event_time).alias("last_alert_at"),
            F.count("*").alias("transaction_count"),
            sum_amounts().alias("total_amount"),
            *alert_counts(),
        )
    )


def daily_queue(flagged: DataFrame, size: int = 20) -> DataFrame:
    """Return the top `size` alerts per posting day, ranked by number of rules fired and then by amount."""
    alerts = flagged.withColumn(
        "rule_count", sum(F.col(flag).cast("int") for flag in ALERT_FLAG_COLUMNS)
    )
    priority_order = [
        F.desc("rule_count"),
        F.desc("transaction_amount"),
        *TRANSACTION_KEY,
    ]
    return top_n_per_key(
        alerts, ["post_date"], priority_order, size, "queue_rank"
    ).select(
        "post_date",
        "queue_rank",
        *TRANSACTION_KEY,
        "name",
        "rule_count",
        "transaction_amount",
    )
