"""Tests for batch job idempotency and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.loading.loads import append_transactions
from cardsieve.loading.replay import replay_quarantine
from cardsieve.plans import merges, nightly, upkeep
from cardsieve.plans.resumable_load import ResumableLoad
from cardsieve.plans.screening_job import screen_feeds
from cardsieve.plans.sql_reports import register_views, write_sql_report
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.rules.baselines import debit_moments
from cardsieve.rules.screening import ALERT_KEY
from cardsieve.schemas import LOAD_ORDER
from cardsieve.sources.warehouse import Warehouse
from tests.support import (
    account_line,
    accounts,
    archive,
    debit,
    write_feed_file,
    stopping_before,
    transaction_line,
    transactions,
    values,
)

OUT_OF_STATE_MERCHANT = "INN SPOKANE WA"


@pytest.fixture
def feeds(tmp_path) -> tuple[str, str]:
    lines = [transaction_line(number=number) for number in range(5, 10)]
    lines += [
        transaction_line(number=10, amount="1070-", descriptor=OUT_OF_STATE_MERCHANT),
        transaction_line(2, 1, descriptor=OUT_OF_STATE_MERCHANT),
    ]
    transaction_file = write_feed_file(tmp_path / "transactions.csv", lines, "\r\n")
    return transaction_file, write_feed_file(
        tmp_path / "accounts.csv", [account_line()]
    )


def read_report_cells(report_dir: Path) -> list[list[str]]:
    text = "".join(
        part.read_text(encoding="utf-8") for part in sorted(report_dir.glob("part-*"))
    )
    return [
        [line[start : start + 31].rstrip() for start in range(0, len(line), 31)]
        for line in text.splitlines()
    ]


def test_screening_job_resumes_after_crash_between_loads(
    spark, tmp_path, feeds, capsys
):
    output_dir = tmp_path / "output"
    with stopping_before("accounts"):
        screen_feeds(spark, *feeds, str(output_dir))
    write_feed_file(
        Path(feeds[0]), [transaction_line(number=99, descriptor=OUT_OF_STATE_MERCHANT)]
    )
    warehouse = screen_feeds(spark, *feeds, str(output_dir), preview_rows=1)

    key_headers = ["Name", "Account Number", "Transaction Number"]
    assert read_report_cells(output_dir / "reports" / "amount") == [
        [*key_headers, "Merchant", "Transaction Amount"],
        ["Ada Quill", "1", "10", "INN", "1070.00"],
    ]
    assert read_report_cells(output_dir / "reports" / "location") == [
        [*key_headers, "Expected Transaction Location", "Actual Transaction Location"],
        ["Ada Quill", "1", "10", "OR", "WA"],
    ]
    assert capsys.readouterr().out.count("Ada Quill") == 2

    screen_feeds(spark, *feeds, str(output_dir), factor=3)
    assert len(read_report_cells(output_dir / "reports" / "amount")) == 1
    assert (
        warehouse.transactions.labels()
        == warehouse.quarantine("accounts").labels()
        == ["initial"]
    )


def test_missing_input_fails_before_creating_tables(spark, tmp_path, feeds):
    with pytest.raises(FileNotFoundError):
        screen_feeds(
            spark, feeds[0], str(tmp_path / "nowhere"), str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_invalid_sql_preserves_existing_report(spark, tmp_path):
    write_sql_report(spark, "SELECT 1 AS same, NULL AS same", str(tmp_path))
    with pytest.raises(AnalysisException):
        write_sql_report(spark, "SELECT * FROM nowhere", str(tmp_path))
    assert read_report_cells(tmp_path) == [["same", "same"], ["1", "NULL"]]


def test_sql_report_supports_ignore_case_and_warns_on_sample_stddev(
    spark, tmp_path, caplog
):
    transactions_df = transactions(
        spark, [debit(1, merchant_state="ór"), debit(3, merchant_state="WA")]
    )
    register_views(transactions_df, accounts(spark, 1), ignore_case=True)
    mismatches_sql = "transactions JOIN account_info USING (account_number) WHERE merchant_state != state"
    query = f"SELECT Name, stddev_pop(transaction_amount) AS s FROM {mismatches_sql} GROUP BY Name"
    write_sql_report(spark, query, str(tmp_path))
    assert read_report_cells(tmp_path) == [["Name", "s"], ["Ada Quill", "0.0"]]
    assert "sample deviation" not in caplog.text
    write_sql_report(
        spark, "SELECT STD (transaction_amount) FROM transactions", str(tmp_path)
    )
    assert "sample deviation" in caplog.text


def test_nightly_alerts_are_unaffected_by_batching_or_crashes(spark):
    files = {
        1: [
            transaction_line(number=2, amount="50+"),
            transaction_line(number=1, descriptor=OUT_OF_STATE_MERCHANT),
        ],
        2: [
            transaction_line(number=3, amount="50+"),
            transaction_line(number=4, amount="90", descriptor=OUT_OF_STATE_MERCHANT),
        ],
    }

    def run_nightly(warehouse: Warehouse, *file_ids: int) -> list:
        validated = TRANSACTION_FEED.check(
            archive(spark, {file_id: files[file_id] for file_id in file_ids})
        )
        return values(
            nightly.screen_deliveries(warehouse, validated),
            "rule",
            "tran_number",
            "file_id",
        )

    control_warehouse, crashed_warehouse = (
        Warehouse.temporary(spark, transactions(spark, [debit(10)]), accounts(spark, 1))
        for _ in range(2)
    )
    run_nightly(control_warehouse, 1)
    with stopping_before("transactions"):
        run_nightly(crashed_warehouse, 1)
    assert (
        run_nightly(control_warehouse, 2)
        == run_nightly(control_warehouse, 1)
        == run_nightly(crashed_warehouse, 1, 2)
        == [("amount", 2, 1), ("location", 4, 2)]
    )


def test_baseline_refresh_reads_only_new_transactions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.transactions.load_once(
        lambda: transactions(spark, [debit(1), debit(3, account=2)])
    )
    refresh_baselines(warehouse)
    batch = TRANSACTION_FEED.check(
        archive(spark, {1: [transaction_line(amount="9"), transaction_line(1, 7, "2")]})
    )
    for _ in range(2):
        append_transactions(warehouse, batch)
    for old_file in tmp_path.glob("transactions/*-initial/part-*"):
        old_file.write_text("deliberately unreadable, for this test")
    assert values(refresh_baselines(warehouse)) == [
        (1, 2, 300, 50_000, 1),
        (2, 1, 300, 90_000, 0),
    ]


def test_correction_moves_row_without_rewriting_unaffected_partitions(spark):
    history = [
        debit(post_date=date(2023, 1, 5)),
        debit(post_date=date(2023, 2, 5)),
        debit(post_date=None),
    ]
    warehouse = Warehouse.temporary(spark)
    table = warehouse.transactions
    table.load_once(lambda: transactions(spark, history))
    corrections = TRANSACTION_FEED.check(
        archive(
            spark, {1: [transaction_line(number=number) for number in (2, 3, 4, "x")]}
        )
    )
    with stopping_before("transactions"):
        merges.merge_corrections(warehouse, corrections)

    merged_df = merges.merge_corrections(warehouse, corrections)
    actions = dict(values(merged_df, "tran_number", "action"))
    assert actions == {1: "unchanged", 2: "updated", 3: "updated", 4: "inserted"}
    assert merged_df.count() == 4
    assert values(table.read().drop(*LOAD_ORDER)) == values(
        merged_df.drop("post_month", "action")
    )
    files = sorted(table.read().inputFiles())
    assert {path.split("/")[-2] for path in files if "-initial/" in path} == {
        "post_month=2023-01-01"
    }

    assert set(values(merges.merge_corrections(warehouse, corrections), "action")) == {
        "unchanged"
    }
    assert sorted(table.read().inputFiles()) == files
    assert warehouse.quarantine("transactions").read().count() == 1


def test_alerts_are_cleared_and_reraised_when_account_holder_relocates(spark):
    warehouse = Warehouse.temporary(
        spark,
        transactions(spark, [debit(), debit(merchant_state="WA")]),
        accounts(spark, 1),
    )

    def relocate_and_rescreen(state: str, label: str) -> dict[int, str]:
        merges.merge_accounts(
            warehouse,
            ACCOUNT_FEED.check(archive(spark, {1: [account_line(state=state)]})),
        )
        return dict(values(merges.rescreen(warehouse, label), "tran_number", "status"))

    assert relocate_and_rescreen("OR", "monday") == {2: "raised"}
    assert (
        relocate_and_rescreen("WA", "tuesday")
        == relocate_and_rescreen("WA", "tuesday")
        == {1: "raised", 2: "cleared"}
    )
    assert relocate_and_rescreen("HI", "wednesday") == {1: "kept", 2: "raised"}


@pytest.mark.parametrize(
    "stop", ["transactions", "quarantine/transactions", "finished_files"]
)
def test_resumed_load_writes_each_row_exactly_once(spark, tmp_path, stop):
    write_feed_file(
        tmp_path / "day 9.csv", [transaction_line(number=1), "made-up broken line"]
    )
    load = ResumableLoad(Warehouse.temporary(spark), str(tmp_path))
    with stopping_before(stop):
        load.run()
    write_feed_file(
        tmp_path / "day 10.csv",
        [transaction_line(number=1), transaction_line(number=2)],
    )

    assert [load.run() for _ in range(3)] == [1, 1, 0]
    loaded_df = load.warehouse.transactions.read()
    assert values(loaded_df, "tran_number", "file_id", "line_number") == [
        (1, 9, 2),
        (2, 10, 3),
    ]
    quarantined_df = load.warehouse.quarantine("transactions").read()
    assert values(quarantined_df, "file_id", "line_number", "reason") == [
        (9, 3, "field_count"),
        (10, 2, "duplicate_key"),
    ]


def validate_transaction_files(spark, files: dict[int, list[str]]):
    return TRANSACTION_FEED.check(archive(spark, files))


def test_corrections_propagate_to_alerts_and_baselines(spark):
    warehouse = Warehouse.temporary(spark, accounts=accounts(spark, 1))
    append_transactions(
        warehouse,
        validate_transaction_files(
            spark,
            {
                1: [
                    transaction_line(descriptor=OUT_OF_STATE_MERCHANT),
                    transaction_line(2),
                ]
            },
        ),
    )
    assert values(merges.rescreen(warehouse, "monday"), "status") == ["raised"]
    assert values(merges.refresh_open_alerts(warehouse)) == [("location", 1, 1)]
    corrections = validate_transaction_files(
        spark, {2: [transaction_line(amount="7"), transaction_line(2, amount="10+")]}
    )
    merges.merge_corrections(warehouse, corrections)
    append_transactions(
        warehouse,
        validate_transaction_files(
            spark,
            {
                3: [
                    transaction_line(descriptor=OUT_OF_STATE_MERCHANT),
                    transaction_line(1, 2),
                ]
            },
        ),
    )

    assert values(merges.rescreen(warehouse, "tuesday"), "status") == ["cleared"]
    assert merges.refresh_open_alerts(warehouse).isEmpty()
    recomputed = values(debit_moments(warehouse.transactions.read()))
    assert (
        values(refresh_baselines(warehouse).drop("added_count"))
        == recomputed
        == [(1, 2, 1700, 1_490_000)]
    )
    merges.merge_accounts(
        warehouse, ACCOUNT_FEED.check(archive(spark, {1: [account_line(state="HI")]}))
    )
    assert merges.refresh_open_alerts(warehouse).count() == 2


def test_overlapping_batches_quarantine_each_rejected_line_once(spark):
    files = {
        1: [transaction_line(), "made-up broken line"],
        2: [transaction_line(), transaction_line(number=2)],
    }
    warehouse = Warehouse.temporary(spark)
    with stopping_before("delivered_files"):
        append_transactions(warehouse, validate_transaction_files(spark, files))
    batches = [{1: files[1]}, files, {2: files[2]}]
    assert [
        append_transactions(warehouse, validate_transaction_files(spark, batch))
        for batch in batches
    ] == [1, 1, 0]
    quarantined_df = warehouse.quarantine("transactions").read()
    assert values(quarantined_df, *LOAD_ORDER, "reason") == [
        (1, 3, "field_count"),
        (2, 2, "duplicate_key"),
    ]


def test_file_rollback_promotes_next_duplicate_and_prevents_reload(spark):
    files = {
        day: [transaction_line(amount=day), transaction_line(number=10 + day)]
        for day in (1, 2, 3)
    }
    warehouse = Warehouse.temporary(spark)
    append_transactions(warehouse, validate_transaction_files(spark, files))
    refresh_baselines(warehouse)
    with stopping_before("transactions"):
        upkeep.roll_back_files(warehouse, [1])
    assert warehouse.transactions.read().count() == 4
    assert [upkeep.roll_back_files(warehouse, [day]).count() for day in (1, 2, 1)] == [
        2,
        2,
        0,
    ]
    assert (
        append_transactions(
            warehouse,
            validate_transaction_files(spark, {1: [transaction_line(number=99)]}),
        )
        == 0
    )
    assert values(warehouse.transactions.read(), "tran_number", "file_id") == [
        (1, 3),
        (13, 3),
    ]
    assert values(refresh_baselines(warehouse), "value_count") == [2]


def test_compaction_preserves_rows_limits_file_size_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.transactions
    table.load_once(lambda: transactions(spark, [debit(account=9, post_date=None)]))
    refresh_baselines(warehouse)
    for night in range(3):
        table.append(
            transactions(spark, [debit(tran_number=3 * n + night) for n in range(9)]),
            f"night-{night}",
        )
    expected_rows = values(table.read())
    with stopping_before("transactions"):
        upkeep.compact(warehouse, rows_per_file=10)
    assert [upkeep.compact(warehouse, rows_per_file=10) for _ in range(2)] == [1, 0]
    assert values(table.read()) == expected_rows
    assert values(upkeep.summarize_file_layout(table)) == [
        (None, 1, 1, 1, False),
        (date(2024, 3, 1), 27, 3, 10, False),
    ]
    assert len(list(tmp_path.glob("transactions/*/post_month=*/part-*"))) == 4
    assert values(refresh_baselines(warehouse), "value_count") == [1, 27]


def test_quarantine_replay_repairs_format_errors_exactly_once_after_crash(spark):
    malformed_fields = {
        "amount": "$5-",
        "time": "2023-05-17 08:04:09",
        "descriptor": ' "INN, THE WA" ',
    }
    lines = [
        transaction_line(**malformed_fields),
        transaction_line(**malformed_fields),
        transaction_line(number=2, amount="$$5"),
    ]
    warehouse = Warehouse.temporary(spark)
    append_transactions(warehouse, validate_transaction_files(spark, {1: lines}))
    with stopping_before("transactions"):
        replay_quarantine(warehouse)
    for _ in range(2):
        outcomes = values(replay_quarantine(warehouse), "line_number", "outcome")
        assert outcomes == [(2, "recovered"), (3, "known_key"), (4, "invalid")]
        assert values(
            warehouse.transactions.read(), "merchant_name", "merchant_state"
        ) == [("INN,", "WA")]
