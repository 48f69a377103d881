"""Tests for streaming jobs under mid-batch failures and out-of-order input."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.loading.feeds import ACCOUNT_FEED
from cardsieve.plans.merges import merge_accounts
from cardsieve.reference_sql import reference_sql
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.accounts import AccountUpsert
from cardsieve.streaming.health import FeedHealth
from cardsieve.streaming.monitors import (
    DebitBursts,
    DisputeMatches,
    LocationAlertWindows,
)
from cardsieve.streaming.replay import split_into_batches, land_rows, replay_rows
from cardsieve.streaming.transactions import (
    LateTransactions,
    RunningAmountAlerts,
    Screening,
    TransactionIngest,
)
from tests.comparison import assert_matches_sql
from tests.support import (
    NOON,
    account_line,
    accounts,
    archive,
    debit,
    write_feed_file,
    create_df,
    stopping_before,
    transaction_line,
    transactions,
    values,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(
        spark, transactions(spark, [debit(10)]), accounts(spark, 1, 2)
    )


def test_restart_completes_batch_that_committed_rows_but_not_alerts(
    warehouse, tmp_path
):
    job = Screening(warehouse, str(tmp_path))
    write_feed_file(
        tmp_path / "1.csv",
        [
            transaction_line(number=1, amount="70"),
            transaction_line(number=2, amount="70"),
        ],
    )
    with stopping_before("stream_alerts"):
        job.catch_up()
    write_feed_file(
        tmp_path / "2.csv",
        [
            transaction_line(number=2, amount="80"),
            transaction_line(number=3, amount="40"),
        ],
    )
    job.catch_up()
    assert values(job.result(), "rule", "tran_number", "transaction_amount") == [
        ("amount", 2, 70),
        ("amount", 3, 40),
    ]
    assert values(warehouse.transactions.read(), "tran_number") == [1, 2, 3]
    assert values(
        warehouse.quarantine("transactions").read(), "file_id", "line_number"
    ) == [(1, 2), (2, 2)]


def test_running_baselines_are_idempotent_on_batch_replay(warehouse, tmp_path):
    job = RunningAmountAlerts(warehouse, str(tmp_path))
    write_feed_file(tmp_path / "1.csv", [transaction_line(number=2, amount="20")])
    with stopping_before("running_alerts"):
        job.catch_up()
    write_feed_file(
        tmp_path / "2.csv",
        [
            transaction_line(number=3, amount="25+"),
            transaction_line(number=4, amount="25.01"),
        ],
    )
    job.catch_up()
    assert values(job.result(), "tran_number", "history_count", "history_mean") == [
        (2, 1, 10.0),
        (4, 2, 15.0),
    ]


@pytest.mark.parametrize(
    ("job_type", "flagged"), [(Screening, [1]), (RunningAmountAlerts, [2])]
)
def test_alerting_streams_can_start_without_any_history(
    spark, tmp_path, job_type, flagged
):
    job = job_type(
        Warehouse.temporary(spark, accounts=accounts(spark, 1)), str(tmp_path)
    )
    write_feed_file(
        tmp_path / "1.csv",
        [
            transaction_line(descriptor="INN WA"),
            transaction_line(number=2, amount="70"),
        ],
    )
    job.catch_up()
    assert values(job.result(), "tran_number") == flagged


def test_lateness_watermark_persists_across_restarts(spark, tmp_path):
    job = LateTransactions(Warehouse.temporary(spark), str(tmp_path))
    first_batch = [
        transaction_line(1, 1, time="09102024 8:00:00"),
        transaction_line(1, 2, time="09032024 1:00:00"),
    ]
    write_feed_file(tmp_path / "1.csv", first_batch)
    job.catch_up()
    second_batch = [
        transaction_line(1, 3, time="09032024 8:00:00"),
        transaction_line(1, 4, time="09032024 7:59:59"),
    ]
    write_feed_file(tmp_path / "2.csv", second_batch)
    with stopping_before("daily_totals"):
        job.catch_up()
    job.catch_up()
    assert values(job.result()) == [
        (date(2024, 9, 3), 2, 20, 1, 10),
        (date(2024, 9, 10), 1, 10, 0, 0),
    ]
    assert values(
        job.warehouse.append_table("late_transactions").read(), "tran_number"
    ) == [4]


def test_account_upsert_ignores_stale_updates(warehouse, tmp_path):
    job = AccountUpsert(warehouse, str(tmp_path), max_files_per_batch=1)
    write_feed_file(tmp_path / "10.csv", [account_line(1, state="WA")])
    job.catch_up()
    write_feed_file(
        tmp_path / "9.csv", [account_line(1, state="HI"), account_line(3, state="")]
    )
    write_feed_file(tmp_path / "8.csv", [account_line(3, state="TX")])
    job.catch_up()
    current_accounts = values(job.result(), "account_number", "state", "source_file_id")
    assert current_accounts == [(1, "WA", 10), (2, "OR", None), (3, "", 9)]


def test_window_counts_include_transactions_from_batches_before_first_alert(
    spark, warehouse, tmp_path
):
    job = LocationAlertWindows(warehouse, str(tmp_path))
    windows = replay_rows(
        job,
        [
            transactions(
                spark,
                [debit(merchant_state="WA", account=9), debit(merchant_state="or")],
            )
        ],
    )
    assert windows.isEmpty()
    warehouse.accounts.replace(
        accounts(spark, {"account_number": 2, "state": "WA"}), "move"
    )
    windows = replay_rows(job, [transactions(spark, [debit(7, account=2)])])
    assert values(windows) == [
        (NOON - timedelta(hours=hours), "OR", 2, 1, 7) for hours in (18, 12, 6, 0)
    ]


def test_late_debit_merges_adjacent_bursts(spark, warehouse, tmp_path):
    job = DebitBursts(warehouse, str(tmp_path))
    initial_debits = [
        debit(after=minutes * MINUTE)
        for minutes in (*range(0, 100, 10), 110, 110, 115, 125)
    ]
    assert values(
        replay_rows(job, [transactions(spark, initial_debits)]), "debit_count"
    ) == [4, 10]
    merged_df = replay_rows(job, [transactions(spark, [debit(after=100 * MINUTE)])])
    assert values(merged_df) == [(1, NOON, NOON + 125 * MINUTE, 15, 150)]


def test_bursts_are_independent_of_arrival_order(
    spark, warehouse, tmp_path, awkward_dir
):
    batches = split_into_batches(
        Dataset(spark, awkward_dir).transactions, F.xxhash64("tran_number"), count=5
    )
    bursts = replay_rows(DebitBursts(warehouse, str(tmp_path)), batches)
    assert_matches_sql(bursts, awkward_dir, reference_sql("stream_debit_bursts"))


def test_dispute_matches_transaction_in_either_arrival_order(
    spark, warehouse, tmp_path
):
    job = DisputeMatches(warehouse, str(tmp_path))

    def process_batch(tran_number: int, *disputes: tuple[int, int, timedelta]) -> list:
        land_rows(
            transactions(spark, [debit(tran_number=tran_number)]),
            job.transactions_folder,
        )
        rows = [
            (dispute_id, 1, tran_id, NOON + delay, None, None)
            for dispute_id, tran_id, delay in disputes
        ]
        land_rows(create_df(spark, schemas.DISPUTES, rows), job.disputes_folder)
        job.catch_up()
        return values(job.result(), "dispute_id", "matched", "delay_seconds")

    early_dispute = (100, 2, MINUTE)
    max_delay = timedelta(days=60)
    assert process_batch(1, early_dispute, early_dispute) == [(100, False, None)]
    assert process_batch(
        2,
        early_dispute,
        (101, 1, max_delay),
        (102, 1, max_delay + timedelta(microseconds=1)),
    ) == [
        (100, True, 60),
        (101, True, max_delay.total_seconds()),
        (102, False, None),
    ]


def test_feed_health_is_idempotent_on_batch_replay(spark, warehouse, tmp_path):
    job = FeedHealth(warehouse, str(tmp_path), length="1 day")
    land_rows(
        archive(
            spark, {0: [transaction_line(), "", transaction_line(amount="made-up")]}
        ),
        job.landing_folder,
    )
    with stopping_before("feed_health"):
        job.catch_up()
    health = replay_rows(job, [archive(spark, {0: [transaction_line()] * 2})])
    assert values(health, "verdict", "line_count", "line_share") == [
        ("transaction_amount", 1, 0.25),
        ("valid", 3, 0.75),
    ]


@pytest.mark.parametrize(
    "job_type", [TransactionIngest, Screening, RunningAmountAlerts, LateTransactions]
)
def test_results_are_independent_of_batch_size_and_file_mtime(
    spark, tmp_path, job_type
):
    for day, mtime in {1: 300, 2: 100, 3: 100, 4: 200}.items():
        event_time = f"{day * 5 % 9:02d}012024 8:00:00"
        lines = [
            transaction_line(1, number, 10 * day**2, time=event_time)
            for number in (2, 10 + day)
        ]
        os.utime(
            write_feed_file(tmp_path / f"tx_2024-09-0{day}.csv", lines), (mtime, mtime)
        )

    def run_job(files_per_batch: int | None) -> list:
        warehouse = Warehouse.temporary(
            spark, transactions(spark, [debit(10)]), accounts(spark, 1)
        )
        job = job_type(warehouse, str(tmp_path), files_per_batch)
        job.catch_up()
        assert values(
            warehouse.transactions.read().where("tran_number = 2"), "file_id"
        ) == [20240901]
        return values(job.result())

    assert run_job(1) == run_job(3) == run_job(None) != []


def test_duplicate_file_number_across_batches_fails_stream(warehouse, tmp_path):
    job = AccountUpsert(warehouse, str(tmp_path))
    write_feed_file(tmp_path / "east_7.csv", [account_line()])
    job.catch_up()
    write_feed_file(tmp_path / "west_7.csv", [account_line(state="WA")])
    with pytest.raises(Exception, match="same file number"):
        job.catch_up()


def test_merge_preserves_lineage_and_batch_writes_only_upserted_accounts(
    spark, warehouse, tmp_path
):
    job = AccountUpsert(warehouse, str(tmp_path))
    write_feed_file(tmp_path / "10.csv", [account_line(1, state="WA")])
    job.catch_up()
    assert warehouse.accounts.written(warehouse.accounts.labels()[-1]).count() == 1
    merge_accounts(
        warehouse,
        ACCOUNT_FEED.check(
            archive(spark, {8: [account_line(1), account_line(2, state="TX")]})
        ),
    )
    write_feed_file(tmp_path / "9.csv", [account_line(1, state="HI")])
    job.catch_up()
    assert values(job.result(), "state", "source_file_id") == [("TX", 8), ("WA", 10)]
