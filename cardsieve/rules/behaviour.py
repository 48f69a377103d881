"""Rules based on the velocity and pattern of debits rather than a single amount or location."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import seconds_between, timestamp_ntz_literal
from cardsieve.functions.moments import Factor
from cardsieve.functions.transactions import (
    sum_amounts,
    cents,
    from_cents,
    has_merchant,
    is_debit,
    is_deposit,
    is_timed,
)
from cardsieve.operators.as_of import as_of_join
from cardsieve.operators.joins import lookup_join, lookup_join_one, bloom_filter_by_keys
from cardsieve.operators.ordered import OrderedGroups, lag_struct, running_sum
from cardsieve.operators.trailing import with_trailing_sums
from cardsieve.rules.baselines import DEFAULT_FACTOR, account_bands
from cardsieve.rules.screening import is_flagged, screening_profiles, with_alert_flags
from cardsieve.schemas import ACCOUNT_KEY, TIME_ORDER, TOTAL, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize

ACCOUNT_MERCHANT_KEY = ["account_number", "merchant_number"]
CHARGE_KEY = [*ACCOUNT_MERCHANT_KEY, "transaction_amount"]

_ONE_DAY = timedelta(days=1)


def duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find debits that repeat an account, merchant and amount within `max_gap`, each paired with the previous one."""
    charges = OrderedGroups.of(
        _timed_debits(transactions).where(has_merchant()), CHARGE_KEY, TIME_ORDER
    )
    event_time = F.col("transaction_datetime")
    prev_time = F.col("before.transaction_datetime")
    return (
        charges.add(before=lag_struct(*TIME_ORDER))
        .rows.where(event_time - prev_time <= F.lit(max_gap))
        .select(
            *TRANSACTION_KEY,
            F.col("before.tran_number").alias("previous_tran_number"),
            "merchant_number",
            "transaction_amount",
            seconds_between(prev_time, event_time).alias("gap_seconds"),
        )
    )


def split_purchases(
    transactions: DataFrame, factor: Factor = DEFAULT_FACTOR
) -> DataFrame:
    """Find same-day debits at one merchant that exceed the account's upper bound in total but not individually."""
    daily_totals = (
        _timed_debits(transactions)
        .where(has_merchant())
        .groupBy(
            *ACCOUNT_MERCHANT_KEY,
            F.col("transaction_datetime").cast("date").alias("purchase_date"),
        )
        .agg(
            F.count("*").alias("debit_count"),
            F.max("transaction_amount").alias("largest_amount"),
            sum_amounts().alias("total_amount"),
        )
        .where(F.col("debit_count") > 1)
    )
    upper_bound = from_cents(F.col("band_high"))
    return (
        lookup_join(daily_totals, account_bands(transactions, factor), ACCOUNT_KEY)
        .where(
            (F.col("largest_amount") <= upper_bound)
            & (F.col("total_amount") > upper_bound)
        )
        .select(*daily_totals.columns)
    )


def unbacked_refunds(transactions: DataFrame, min_deposit_months: int = 3) -> DataFrame:
    """Find deposits after which an account's cumulative refunds from a merchant exceed its cumulative spend there.

    A `regular_payer`, such as an employer, has more deposits than debits, and deposits in at least
    `min_deposit_months` distinct months.
    """
    amount = F.col("transaction_amount")
    payments = transactions.where(
        is_timed() & has_merchant() & (is_debit() | is_deposit())
    )
    payments = payments.select(
        *ACCOUNT_MERCHANT_KEY, *TIME_ORDER, "transaction_type", amount
    )
    refund_keys = payments.where(is_deposit()).select(*ACCOUNT_MERCHANT_KEY).distinct()
    ledger = OrderedGroups.of(
        materialize(
            lookup_join(payments, refund_keys, ACCOUNT_MERCHANT_KEY, "left_semi")
        ),
        ACCOUNT_MERCHANT_KEY,
        TIME_ORDER,
    ).add(
        spent_total=running_sum(F.when(is_debit(), amount).otherwise(0)),
        refunded_total=running_sum(F.when(is_deposit(), amount).otherwise(0)),
    )
    spent = F.col("spent_total")
    refunded = F.col("refunded_total")
    deposit_months = F.count_distinct(
        F.when(
            is_deposit(), F.trunc(F.col("transaction_datetime").cast("date"), "month")
        )
    )
    is_regular_payer = (F.count_if(is_deposit()) > F.count_if(is_debit())) & (
        deposit_months >= min_deposit_months
    )
    payer_flags = payments.groupBy("merchant_number").agg(
        is_regular_payer.alias("regular_payer")
    )
    return lookup_join(
        ledger.rows.where(is_deposit() & (refunded > spent)),
        payer_flags,
        ["merchant_number"],
    ).select(
        *TRANSACTION_KEY,
        "merchant_number",
        amount,
        spent.cast(TOTAL),
        refunded.cast(TOTAL),
        "regular_payer",
    )


def velocity_alerts(transactions: DataFrame, min_debits: int = 5) -> DataFrame:
    """Flag debits whose account has at least `min_debits` debits in the trailing hour, including timestamp ties."""
    sums = {"hour_count": F.lit(1), "hour_total": F.col("transaction_amount")}
    return (
        with_trailing_sums(
            _timed_debits(transactions),
            ACCOUNT_KEY,
            TIME_ORDER,
            timedelta(hours=1),
            sums,
            closed="end",
        )
        .where(F.col("hour_count") >= min_debits)
        .select(
            *TRANSACTION_KEY,
            "transaction_datetime",
            "hour_count",
            F.col("hour_total").cast(TOTAL),
        )
    )


def card_testing_alerts(
    transactions: DataFrame,
    max_probe_amount: Decimal = Decimal("2.00"),
    min_charge_amount: Decimal = Decimal("100.00"),
    min_probes: int = 3,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Flag large debits preceded by several very small ones within `lookback`, a sign of stolen card testing."""
    amount = F.col("transaction_amount")
    charges = with_trailing_sums(
        _timed_debits(transactions),
        ACCOUNT_KEY,
        TIME_ORDER,
        lookback,
        {"probe_count": F.lit(1)},
        counted=amount.between(0, max_probe_amount),
        tested=amount >= min_charge_amount,
        earliest="first_probe_at",
    )
    return charges.where(F.col("probe_count") >= min_probes).select(
        *TRANSACTION_KEY, amount, "probe_count", "first_probe_at"
    )


def dormant_reactivations(
    transactions: DataFrame, silence: timedelta = timedelta(days=90)
) -> DataFrame:
    """Find transactions that reactivate a dormant account, with the debit count and total for the first 24 hours.

    `silence` is the minimum period of inactivity and must be at least one day. Only debits near a reactivation
    are shuffled, so a high-volume account adds only scan cost.
    """
    if silence < _ONE_DAY:
        raise ValueError("a silence lasts at least a day")
    event_time = F.col("transaction_datetime")
    reactivated_at = F.col("woke_at")
    join_key = [*ACCOUNT_KEY, "day"]
    reactivations = materialize(_find_reactivations(transactions, silence))
    first_day = reactivated_at.cast("date")
    reactivation_days = reactivations.withColumn(
        "day", F.explode(F.array(first_day, F.date_add(first_day, 1)))
    )
    debits = _timed_debits(transactions).select(
        *ACCOUNT_KEY, event_time, "transaction_amount"
    )
    candidates = lookup_join(
        bloom_filter_by_keys(
            debits.withColumn("day", event_time.cast("date")),
            reactivation_days,
            join_key,
        ),
        reactivation_days,
        join_key,
    )
    return (
        candidates.where(
            (event_time >= reactivated_at)
            & (event_time - reactivated_at < F.lit(_ONE_DAY))
        )
        .unionByName(reactivations, allowMissingColumns=True)
        .groupBy(*reactivations.columns)
        .agg(
            F.count(event_time).alias("first_day_count"),
            sum_amounts().alias("first_day_total"),
        )
    )


def recurring_charges(
    transactions: DataFrame,
    accounts: DataFrame,
    min_dates: int = 3,
    min_gap_days: int = 27,
    max_gap_days: int = 33,
) -> DataFrame:
    """Find monthly charges with the same account, merchant and amount, and count the alerts they trigger."""
    debits = _timed_debits(transactions).where(has_merchant())
    screened = with_alert_flags(
        lookup_join_one(
            debits, screening_profiles(transactions, accounts), ACCOUNT_KEY, "left"
        )
    )
    # The collected set is bounded by the number of calendar days, regardless of the number of debits.
    charges = screened.groupBy(*CHARGE_KEY).agg(
        F.sort_array(F.collect_set(F.col("transaction_datetime").cast("date"))).alias(
            "dates"
        ),
        F.count_if(is_flagged()).alias("flagged_count"),
    )
    dates = F.col("dates")
    date_count = F.size("dates")
    gaps = F.transform(
        F.slice(dates, 2, date_count), lambda day, index: F.datediff(day, dates[index])
    )
    is_monthly = (date_count >= min_dates) & F.forall(
        gaps, lambda gap: gap.between(min_gap_days, max_gap_days)
    )
    return charges.where(is_monthly).select(
        *CHARGE_KEY,
        date_count.cast("long").alias("date_count"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
        "flagged_count",
    )


def takeover_alerts(
    history: DataFrame,
    new_transactions: DataFrame,
    contact_changes: DataFrame,
    factor: Factor = DEFAULT_FACTOR,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Flag new debits that are unusually large for the account's `history` and follow a recent contact change."""
    bands = account_bands(history, factor)
    high_outliers = lookup_join(
        _timed_debits(new_transactions), bands, ACCOUNT_KEY
    ).where(cents() > F.col("band_high"))
    debits = high_outliers.select(
        *TRANSACTION_KEY, "transaction_datetime", "transaction_amount"
    )
    after_change = as_of_join(
        debits, contact_changes, ACCOUNT_KEY, TIME_ORDER, "changed_at"
    )
    return after_change.where(
        F.col("transaction_datetime") - F.col("changed_at") <= F.lit(lookback)
    )


def _timed_debits(transactions: DataFrame) -> DataFrame:
    return transactions.where(is_debit() & is_timed())


def _find_reactivations(transactions: DataFrame, silence: timedelta) -> DataFrame:
    """Return the key, `woke_at` and `silent_days` of each transaction at least `silence` after the previous one.

    Time buckets are no longer than `silence`, so only a bucket's first transaction can be a reactivation. Buckets
    are aggregated map-side, and each account's window partition has one row per bucket regardless of volume.
    """
    event_time = F.col("transaction_datetime")
    reactivated_at = F.col("woke_at")
    last_seen = F.col("last_seen")
    time_bucket = F.floor(
        seconds_between(timestamp_ntz_literal(date.min), event_time)
        / int(silence.total_seconds())
    ).alias("period")
    first_transaction = F.min(
        F.struct(event_time.alias("woke_at"), "tran_number")
    ).alias("first")
    inactive_days = F.floor(
        seconds_between(last_seen, reactivated_at) / _ONE_DAY.total_seconds()
    ).cast("int")
    return (
        transactions.where(is_timed())
        .groupBy(*ACCOUNT_KEY, time_bucket)
        .agg(first_transaction, F.max(event_time).alias("last"))
        .withColumn(
            "last_seen",
            F.lag("last").over(Window.partitionBy(*ACCOUNT_KEY).orderBy("period")),
        )
        .select(*ACCOUNT_KEY, "first.*", "last_seen")
        .where(reactivated_at - last_seen >= F.lit(silence))
        .select(*TRANSACTION_KEY, reactivated_at, inactive_days.alias("silent_days"))
    )
