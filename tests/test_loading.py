"""Tests for loading text files into typed tables. The malformed lines are synthetic."""

import logging
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.loading.loads import append_transactions, load_feed
from cardsieve.sources.feed_files import restore_files, scan_feed, with_load_order
from cardsieve.sources.warehouse import Warehouse
from tests.support import (
    account_line,
    archive,
    debit,
    write_feed_file,
    settings,
    transaction_line,
    transactions,
    values,
)

word = st.text(
    st.characters(exclude_characters=", \r\n", exclude_categories=["Cs"]),
    min_size=1,
    max_size=8,
)
typed_rows = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)).map(
        lambda timestamp: timestamp.replace(microsecond=0)
    ),
    st.decimals(Decimal("-99999999.99"), Decimal("99999999.99"), places=2),
    st.sampled_from(["debit", "deposit"]),
    st.dates(date(1900, 1, 1)),
    word,
    word,
    st.sampled_from(["OR", "US", "é1"]),
    st.integers(-(2**31), 2**31 - 1),
)


@example_settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(typed_rows, min_size=25, max_size=40), st.sampled_from(["\n", "\r\n"]))
def test_rows_round_trip_through_feed_file(spark, tmp_path_factory, rows, line_ending):
    lines = [
        f" {account},{timestamp:%m%d%Y %H:%M:%S},{amount}{'+' if tran_type == 'deposit' else '-'},{post_date.month}{post_date:%d%Y},"
        f"{merchant} ,{name} 12 TOWN {state}US,{category},{tran_number}"
        for tran_number, (
            account,
            timestamp,
            amount,
            tran_type,
            post_date,
            merchant,
            name,
            state,
            category,
        ) in enumerate(rows)
    ]
    validated = TRANSACTION_FEED.check_files(
        spark,
        write_feed_file(
            tmp_path_factory.mktemp("feed") / "feed.csv", lines, line_ending
        ),
    )
    assert values(validated.table_rows()) == sorted(
        (*row, tran_number) for tran_number, row in enumerate(rows)
    )


def test_load_order_preserves_line_numbers_across_splits_and_sorts_files_numerically(
    spark, tmp_path
):
    feed_dir = tmp_path / "in [2024] box"
    lines = [
        f"line {line_number}" if line_number % 7 else ""
        for line_number in range(2, 400)
    ]
    write_feed_file(feed_dir / "day 10.csv", lines)
    write_feed_file(feed_dir / "older" / "day 9.csv", lines, "\r\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        raw_df = scan_feed(spark, str(feed_dir))
        assert raw_df.rdd.getNumPartitions() > 10
        numbered_lines = values(
            with_load_order(raw_df), "file_id", "line_number", "line"
        )
    assert numbered_lines == [
        (file_id, line_number, line + suffix)
        for file_id, suffix in ((9, "\r"), (10, ""))
        for line_number, line in enumerate(["header", *lines], start=1)
    ]


def test_file_id_uses_all_date_digits_in_file_name(spark, tmp_path):
    expected_file_ids = {
        "tx_2024-09-02.csv": 20240902,
        "tx 2024_9_3 v2.csv": 20240903,
        "tx_20240904_1.csv": 20240904,
        "2024.10.10.csv": 20241010,
        "tx_2024-09-05T0830.csv": 202409050830,
        "tx_20240906_083001.csv": 20240906083001,
        "batch_123456.csv": 123456,
        "batch_1234567_2.csv": 1234567,
        "plain.csv": 0,
    }
    for file_name in expected_file_ids:
        write_feed_file(tmp_path / file_name, [file_name])
    lines_df = with_load_order(scan_feed(spark, str(tmp_path))).where("line_number = 2")
    assert dict(values(lines_df, "line", "file_id")) == expected_file_ids


def test_rejects_files_with_ambiguous_load_order(spark, tmp_path):
    for file_name in ("east.csv", "west.csv"):
        write_feed_file(tmp_path / file_name, [transaction_line()])
    with pytest.raises(SparkRuntimeException, match="same file number"):
        TRANSACTION_FEED.check_files(spark, str(tmp_path))


def test_file_restored_in_chunks_reads_as_single_file(spark, tmp_path):
    lines_df = archive(spark, {1: [f"line {i}\r" for i in range(20)], 2: []}).where(
        "line_number <> 7"
    )
    restore_files(lines_df, str(tmp_path), lines_per_piece=5)
    restored_df = with_load_order(scan_feed(spark, str(tmp_path))).where("line <> ''")
    assert values(restored_df, "file_id", "line_number", "line") == values(
        lines_df, "file_id", "line_number", "line"
    )


def test_keeps_first_valid_line_per_key_and_reports_rejected_lines(spark):
    files = {
        1: [
            transaction_line(amount="n/a", category=""),
            " \r",
            transaction_line(amount="2"),
            "header",
        ],
        2: [
            transaction_line(amount="3"),
            transaction_line(number=2, merchant="m" * 256),
            transaction_line() + ",",
        ],
    }
    validated = TRANSACTION_FEED.check(archive(spark, files))
    assert values(validated.table_rows(), "transaction_amount") == [2]
    assert values(validated.last_valid(), "transaction_amount") == [3]
    accepted_df, rejected_df = validated.admit()
    assert values(accepted_df) == values(validated.first_valid())
    assert values(rejected_df, "file_id", "line_number", "reason") == [
        (1, 2, "transaction_amount"),
        (1, 5, "field_count"),
        (2, 2, "duplicate_key"),
        (2, 3, "merchant_number"),
        (2, 4, "field_count"),
    ]


def test_parses_custom_separator(spark):
    lines_df = archive(
        spark, {1: [account_line().replace(",", "|").replace("Quill", "Quill, Jr")]}
    )
    assert values(
        replace(ACCOUNT_FEED, separator="|").check(lines_df).table_rows(), "name"
    ) == ["Ada Quill, Jr"]


def test_rejected_account_lines_do_not_leak_pii_to_quarantine_or_logs(
    spark, tmp_path, caplog
):
    # The extra comma shifts the phone number into the account number field.
    path = write_feed_file(
        tmp_path / "accounts.csv",
        [account_line(), account_line(), account_line(2, last="Quill, Jr")],
    )
    warehouse = Warehouse.temporary(spark)
    with caplog.at_level(logging.INFO, "cardsieve"):
        assert load_feed(warehouse, warehouse.accounts, ACCOUNT_FEED, path)
    assert values(warehouse.accounts.read(), "name", "unit", "zip") == [
        ("Ada Quill", "", "9730")
    ]
    assert values(warehouse.quarantine("accounts").read()) == [
        (0, 3, "duplicate_key", 1),
        (0, 4, "field_count", None),
    ]
    assert "{'duplicate_key': 1, 'field_count': 1}" in caplog.text
    assert "Quill" not in caplog.text


def test_append_preserves_existing_rows_and_is_idempotent(spark):
    warehouse = Warehouse.temporary(
        spark, transactions(spark, [debit(1, post_date=None)])
    )
    lines = [
        transaction_line(number=1, amount="5"),
        transaction_line(number=2, amount="6"),
    ]
    inserted_counts = [
        append_transactions(
            warehouse, TRANSACTION_FEED.check(archive(spark, {file_id: lines}))
        )
        for file_id in (1, 1, 2)
    ]
    assert inserted_counts == [1, 0, 0]
    stored_df = warehouse.transactions.read()
    assert values(stored_df, "transaction_amount", "post_date") == [
        (1, None),
        (6, date(2023, 5, 18)),
    ]
    assert values(stored_df, "file_id", "line_number") == [(None, None), (1, 3)]
    assert values(
        warehouse.quarantine("transactions").read(), "file_id", "line_number"
    ) == [(1, 2), (2, 2), (2, 3)]
