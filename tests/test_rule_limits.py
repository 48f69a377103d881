"""Boundary tests for time-based rules. The night after `NOON` has a daylight-saving (DST) gap."""

import random
from datetime import date, timedelta
from itertools import accumulate

from cardsieve import schemas
from cardsieve.loading.feeds import ACCOUNT_FEED
from cardsieve.profiles.history import find_contact_changes, state_history
from cardsieve.review.timeliness import detection_delay, dispute_maturity
from cardsieve.review.worklists import alert_cases
from cardsieve.rules import amounts, behaviour, locations, merchants, shifts
from cardsieve.rules.screening import flagged_transactions, screen
from tests.support import (
    NOON,
    account_line,
    accounts,
    archive,
    debit,
    deposit,
    create_df,
    transactions,
    values,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def test_trailing_window_includes_start_and_excludes_current_timestamp(spark):
    deposits = [
        deposit(99),
        deposit(99, after=90 * DAY),
        deposit(99, after=90 * DAY + TICK),
    ]
    alerts = amounts.trailing_outliers(transactions(spark, [debit(10)] * 5 + deposits))
    assert values(alerts, "tran_number", "history_count", "history_mean") == [
        (7, 5, 10.0)
    ]


def test_velocity_window_includes_ties_and_excludes_start(spark):
    rows = [debit(1)] * 4 + [debit(2, after=HOUR - TICK)] * 2 + [debit(3, after=HOUR)]
    alerts = behaviour.velocity_alerts(transactions(spark, rows))
    assert values(alerts, "tran_number", "hour_count", "hour_total") == [
        (5, 6, 8),
        (6, 6, 8),
    ]


def test_duplicate_charge_references_previous_transaction(spark):
    rows = [
        debit(),
        debit(),
        debit(after=2 * MINUTE),
        debit(after=4 * MINUTE + TICK),
        debit(merchant_number="07"),
    ]
    alerts = behaviour.duplicate_charges(transactions(spark, rows))
    assert values(alerts, "tran_number", "previous_tran_number", "gap_seconds") == [
        (2, 1, 0),
        (3, 2, 120),
    ]


def test_card_testing_counts_probes_within_hour_before_large_debit(spark):
    probes = [
        debit(0),
        debit(2, after=MINUTE),
        debit(1, after=MINUTE),
        debit(-1),
        debit("2.01"),
    ]
    large_debits = [
        debit(100, after=MINUTE),
        debit(100, after=HOUR),
        debit(100, after=HOUR + TICK),
    ]
    alerts = behaviour.card_testing_alerts(transactions(spark, probes + large_debits))
    assert values(alerts, "tran_number", "probe_count", "first_probe_at") == [
        (7, 3, NOON)
    ]


def test_deposit_reactivates_dormant_account(spark):
    rows = [debit(), deposit(after=90 * DAY), debit(7, after=90 * DAY)]
    rows += [debit(after=91 * DAY), debit(after=181 * DAY - TICK)]
    assert values(behaviour.dormant_reactivations(transactions(spark, rows))) == [
        (1, 2, NOON + 90 * DAY, 90, 1, 7)
    ]


def test_dormant_periods_are_detected_regardless_of_calendar_alignment(spark):
    rng = random.Random(0)
    gaps = rng.choices(
        [0 * DAY, 7 * HOUR, DAY - TICK, DAY, 3 * DAY - TICK, 3 * DAY, 7 * DAY], k=400
    )
    offsets = list(accumulate(gaps))
    first_day_counts = [
        sum(start <= offset < start + DAY for offset in offsets) for start in offsets
    ]
    expected = [
        (1, tran_number, NOON + offset, gap.days, count, 10 * count)
        for tran_number, (offset, gap, count) in enumerate(
            zip(offsets, gaps, first_day_counts, strict=True), 1
        )
        if tran_number > 1 and gap >= 3 * DAY
    ]
    df = transactions(spark, [debit(after=offset) for offset in offsets])
    assert values(behaviour.dormant_reactivations(df, silence=3 * DAY)) == expected


def test_rapid_state_changes_use_wall_clock_time_across_dst_gap(spark):
    states = create_df(
        spark, schemas.STATES, [("OR", ["WA"]), ("WA", None), ("HI", [])]
    )
    visits = {13.5: "OR", 14: "42", 14.5: "hi", 16: "OR", 16.5: "WA", 17: "OR"}
    df = transactions(
        spark,
        [
            debit(after=hours * HOUR, merchant_state=state)
            for hours, state in visits.items()
        ],
    )
    alerts = locations.rapid_state_changes(df, states)
    assert values(alerts, "from_state", "to_state", "gap_seconds") == [
        ("OR", "HI", 3600),
        ("WA", "OR", 1800),
    ]


def test_trip_ends_only_on_home_state_transaction(spark):
    states = ["WA", "wá", "HI", "or", "WA", "OR"]
    df = transactions(
        spark,
        [
            debit(after=100 * DAY * index, merchant_state=state)
            for index, state in enumerate(states)
        ],
    )
    trips = locations.out_of_state_trips(df, accounts(spark, 1))
    assert values(trips, "first_tran_number", "transaction_count", "state_count") == [
        (1, 3, 2)
    ]


def test_new_alert_case_starts_when_gap_exceeds_72_hours(spark):
    rows = [
        debit(),
        debit(after=72 * HOUR),
        debit(after=144 * HOUR + TICK),
        debit(transaction_datetime=None),
    ]
    flagged = flagged_transactions(
        transactions(spark, rows), accounts(spark, {"account_number": 1, "state": "WA"})
    )
    assert values(alert_cases(flagged), "case_no", "transaction_count") == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]


def test_home_state_change_is_effective_from_received_time(spark):
    feed = archive(
        spark,
        {
            1: [account_line(state="ór")],
            2: [account_line(state="WA")],
            3: [account_line(state="OR")],
        },
    )
    history = state_history(accounts(spark, 1), ACCOUNT_FEED.check(feed).valid())
    moved, returned = NOON + 2 * DAY, NOON + 3 * DAY
    assert values(history) == [
        (1, 1, "OR", None, moved),
        (1, 2, "WA", moved, returned),
        (1, 3, "OR", returned, None),
    ]
    df = transactions(
        spark, [debit(after=2 * DAY - TICK), debit(after=2 * DAY), debit(after=3 * DAY)]
    )
    assert values(locations.mismatches_as_of(df, history), "tran_number") == [2]


def test_takeover_alert_requires_contact_change_within_seven_days(spark):
    blank_contact = {"email": "", "mobile": ""}
    feed = archive(
        spark,
        {0: [account_line(**blank_contact), account_line(2)], 1: [account_line()]},
    )
    changes = find_contact_changes(accounts(spark, 1), ACCOUNT_FEED.check(feed).valid())
    assert values(changes) == [(1, NOON + DAY)]
    large_debits = [
        debit(500, after=offset)
        for offset in (DAY - TICK, DAY, 8 * DAY, 8 * DAY + TICK)
    ]
    incoming_df = transactions(spark, [*large_debits, debit(1, after=DAY)])
    alerts = behaviour.takeover_alerts(
        transactions(spark, [debit(10)]), incoming_df, changes
    )
    assert values(alerts, "tran_number") == [2, 3]


def test_new_state_lookback_is_exactly_90_days(spark):
    visits = [
        (0 * DAY, "WA"),
        (90 * DAY, "wá"),
        (91 * DAY, "HI"),
        (92 * DAY, "OR"),
        (180 * DAY + TICK, "WA"),
    ]
    df = transactions(
        spark, [debit(after=offset, merchant_state=state) for offset, state in visits]
    )
    alerts = locations.new_state_alerts(df, accounts(spark, 1))
    assert values(alerts, "tran_number", "last_visit_at") == [
        (1, None),
        (3, None),
        (5, NOON + 90 * DAY),
    ]


def test_split_purchases_are_grouped_by_calendar_day_and_merchant(spark):
    rows = [
        debit(),
        debit(after=12 * HOUR - TICK),
        debit(after=12 * HOUR),
        debit(merchant_number="07"),
    ]
    alerts = behaviour.split_purchases(transactions(spark, rows))
    assert values(alerts) == [(1, "007", NOON.date(), 2, 10, 20)]


def test_refunds_are_flagged_when_running_total_exceeds_prior_spend(spark):
    rows = [
        debit(10),
        deposit(6),
        deposit(4),
        deposit("0.01"),
        debit(50),
        deposit(9, merchant_number="07"),
    ]
    alerts = behaviour.unbacked_refunds(transactions(spark, rows))
    assert values(alerts, "tran_number", "spent_total") == [(4, 10), (6, 0)]


def test_preventable_fraud_starts_after_first_alert_and_dispute_maturity_uses_whole_weeks(
    spark,
):
    df = transactions(
        spark,
        [
            debit(1),
            debit(2, after=HOUR, merchant_state="WA"),
            debit(4, after=HOUR + TICK),
        ],
    )
    reports = [(1, 7 * DAY), (1, 30 * DAY), (2, 7 * DAY), (3, -DAY)]
    dispute_rows = [
        (n, 1, number, NOON + offset, "fraud", None)
        for n, (number, offset) in enumerate(reports)
    ]
    disputes = create_df(spark, schemas.DISPUTES, dispute_rows)
    delays = detection_delay(screen(df, accounts(spark, 1)), disputes)
    assert values(delays) == [(1, NOON, NOON + HOUR, NOON - DAY, 3, 7, 4)]
    assert values(dispute_maturity(df, disputes), "weeks_to_report", "known_share") == [
        (0, 2 / 3),
        (1, 1.0),
    ]


def test_spending_shifts_detects_sustained_change_and_ignores_single_outlier(spark):
    shifted = [
        debit(10 + day % 3 + (30 if day >= 18 else 0), after=day * DAY)
        for day in range(30)
    ]
    stable = [
        debit(99999 if day == 18 else 10 + day % 3, account=2, after=day * DAY)
        for day in range(30)
    ]
    shifts_df = shifts.spending_shifts(
        transactions(spark, [*shifted, *stable, debit(account=3)])
    )
    assert values(shifts_df.drop("p_value")) == [
        (1, NOON + 17 * DAY, 18, 12, 11.0, 41.0)
    ]


def test_home_state_inference_requires_strict_majority(spark):
    visits = {
        1: "WA WA wa OR HI",
        2: "WA WA WA OR HI",
        3: "WA WA WA OR OR OR",
        4: "42 42 42 42 OR",
        5: "WA WA WA OR",
    }
    rows = [
        debit(account=number, merchant_state=state)
        for number, codes in visits.items()
        for state in codes.split()
    ]
    states = create_df(spark, schemas.STATES, [("WA", []), ("OR", [])])
    alerts = locations.mismatches_with_inferred_home(
        transactions(spark, rows), accounts(spark, 2), states
    )
    assert values(alerts, "tran_number", "likely_state") == [(4, "WA"), (5, "WA")]


def test_exposure_window_spans_first_to_last_victim_visit(spark):
    frauds = [
        debit(account=victim, after=9 * DAY, merchant_number="9")
        for victim in (1, 2, 3)
    ]
    visits = [
        (1, DAY),
        (2, 2 * DAY),
        (3, 3 * DAY),
        (4, DAY - TICK),
        (5, DAY),
        (6, 3 * DAY),
        (7, 3 * DAY + TICK),
    ]
    unaffected = [
        debit(account=number, merchant_number="elsewhere") for number in range(100, 300)
    ]
    df = transactions(
        spark,
        frauds
        + unaffected
        + [debit(account=number, after=offset) for number, offset in visits],
    )
    disputes = create_df(
        spark, schemas.DISPUTES, [(n, n, n, NOON, "fraud", None) for n in (1, 2, 3)]
    )
    assert values(merchants.cards_at_risk(df, disputes), "account_number") == [5, 6]


def test_fraud_free_month_resets_merchant_watchlist_streak(spark):
    post_dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 3, 1),
        date(2024, 4, 30),
        date(2024, 5, 1),
    ]
    df = transactions(spark, [debit(post_date=day) for day in post_dates])
    disputes = create_df(
        spark, schemas.DISPUTES, [(n, 1, n, NOON, "fraud", None) for n in range(1, 6)]
    )
    watchlist = values(
        merchants.fraud_watchlist(df, disputes, min_frauds=1),
        "post_month",
        "months_in_a_row",
    )
    assert [streak for _, streak in watchlist] == [1, 2, 1, 2, 3]


def test_cards_at_risk_detects_merchant_breach_and_ignores_random_fraud(spark):
    rng = random.Random(0)
    visited = {account: rng.sample(range(40), 3) for account in range(800)}
    visits = [
        debit(account=account, merchant_number=str(number))
        for account in visited
        for number in visited[account]
    ]

    def get_at_risk_accounts(victims: list[int]) -> list[int]:
        frauds = [
            debit(account=victim, after=9 * DAY, merchant_number="", tran_number=0)
            for victim in victims
        ]
        disputes = create_df(
            spark,
            schemas.DISPUTES,
            [(victim, victim, 0, NOON, "fraud", None) for victim in victims],
        )
        return values(
            merchants.cards_at_risk(transactions(spark, visits + frauds), disputes),
            "account_number",
        )

    random_victims = rng.sample(range(800), 120)
    exposed = [account for account in visited if 7 in visited[account]]
    assert get_at_risk_accounts(random_victims) == []
    victims = {*random_victims, *exposed[::2]}
    assert get_at_risk_accounts(sorted(victims)) == sorted(set(exposed) - victims)


def test_regular_payer_flag_distinguishes_payroll_from_refunds(spark):
    payroll = [
        deposit(900, after=month * 31 * DAY, merchant_number="employer")
        for month in range(3)
    ]
    refunds = [deposit(900, after=month * 31 * DAY) for month in range(3)]
    alerts = behaviour.unbacked_refunds(
        transactions(spark, payroll + refunds + [debit(account=2)] * 3)
    )
    assert (
        values(alerts, "merchant_number", "regular_payer")
        == [("007", False)] * 3 + [("employer", True)] * 3
    )
