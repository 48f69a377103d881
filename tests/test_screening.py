"""Tests for the amount and location screening rules against hand-calculated results."""

from decimal import Decimal

import pytest

from cardsieve.rules import screening
from cardsieve.rules.baselines import account_baseline, clipped_baseline
from tests.support import accounts, debit, deposit, transactions, values

AMOUNT_CASES = {
    "above the band": ([10, 10, 10, 10, 10, 70], [], [70]),
    "below the band": ([70, 70, 70, 70, 70, 10], [], [10]),
    "exactly on the bound": ([10, 10, 10, 10, 60], [], []),
    "population deviation, and deposits are tested": ([10, 20], [25, 26], [26]),
    "one debit is history enough": ([40], [40, 41], [41]),
    "no debits, no baseline": ([], [1, 9000], []),
}


@pytest.mark.parametrize("case", AMOUNT_CASES)
@pytest.mark.parametrize("shift", [Decimal(0), Decimal("99990999.99")])
def test_amount_rule(spark, case, shift):
    debits, deposits, expected = (
        [amount + shift for amount in amounts] for amounts in AMOUNT_CASES[case]
    )
    df = transactions(spark, [*map(debit, debits), *map(deposit, deposits)])
    assert (
        values(screening.amount_outliers(df, accounts(spark, 1)), "TransactionAmount")
        == expected
    )


def test_rounding_error_does_not_flag_amounts_at_threshold(spark):
    amounts = {
        number: [Decimal(number) / 100] * 4 + [Decimal(number * 37) / 100]
        for number in range(1, 500)
    }
    df = transactions(
        spark,
        [
            debit(amount, number)
            for number, debits in amounts.items()
            for amount in debits
        ],
    )
    holders = accounts(spark, *amounts)
    assert screening.amount_outliers(df, holders).isEmpty()
    assert screening.amount_outliers(df, holders, factor=1.99).count() == len(amounts)


def test_location_rule(spark):
    cases = {
        ("OR", "WA"): True,
        ("OR", "or"): False,
        ("ÓR", "OR"): False,
        ("", "OR"): True,
        ("OR ", "OR"): True,
    }
    cases[None, "OR"] = False
    holders = accounts(
        spark,
        *(
            {"account_number": number, "state": home}
            for number, (home, _) in enumerate(cases)
        )
    )
    df = transactions(
        spark,
        [
            deposit(account=number, merchant_state=state)
            for number, (_, state) in enumerate(cases)
        ],
    )
    alerts = screening.location_mismatches(df, holders)
    assert values(alerts, "ExpectedState", "ActualState") == sorted(
        pair for pair, flagged in cases.items() if flagged
    )
    assert values(screening.location_mismatch_amounts(df, holders), "Merchant") == [
        "OR",
        "OR",
        "WA",
    ]


def test_unknown_account_triggers_no_rules_and_known_account_can_trigger_both(spark):
    rows = [
        row
        for number in (1, 2)
        for row in (debit(10, number), deposit(99, number, merchant_state="WA"))
    ]
    screened = screening.screen(
        transactions(spark, rows), accounts(spark, 1), keep_unknown=True
    )
    assert screened.count() == 4
    assert values(screening.explode_by_rule(screened), *screening.ALERT_KEY) == [
        ("amount", 1, 2),
        ("location", 1, 2),
    ]


def test_baseline_requires_exact_match_on_debit_type(spark):
    excluded = [
        deposit(500),
        debit(500, transaction_type=None),
        debit(500, transaction_type="Debit"),
    ]
    assert values(
        account_baseline(transactions(spark, [debit(10), debit(20), *excluded]))
    ) == [(1, 2, 30, 15.0, 5.0)]


def test_clipping_removes_one_outlier_per_iteration_and_stops_after_five(spark):
    rows = (
        [debit(1)] * 10
        + [debit(10**power) for power in range(1, 8)]
        + [debit(1, account=2), debit(900, account=2)]
    )
    clipped = clipped_baseline(transactions(spark, rows))
    assert values(
        clipped, "account_number", "kept_count", "removed_count", "rounds"
    ) == [(1, 12, 5, 5), (2, 2, 0, 0)]
