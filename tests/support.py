"""Shared test helpers and builders for small input datasets."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve import schemas
from cardsieve.sources.tables import Table

NOON = datetime(2024, 3, 9, 12)

# Small enough that any group with more than a few rows is split like a hot key.
TINY_SLICE_ROWS = 7

TABLES = {
    "card_transactions": schemas.TRANSACTIONS,
    "account_info": schemas.ACCOUNTS,
    "transaction_feed": schemas.FEED_ARCHIVE,
    "account_feed": schemas.FEED_ARCHIVE,
    "disputes": schemas.DISPUTES,
    "state_codes": schemas.STATES,
}


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def debit(amount="10", account=1, after=timedelta(0), **columns) -> dict:
    """Build a debit row for an Oregon merchant, timestamped `NOON + after`."""
    return {
        "account_number": account,
        "transaction_datetime": NOON + after,
        "transaction_amount": Decimal(str(amount)),
        "transaction_type": "debit",
        "post_date": date(2024, 3, 10),
        "merchant_number": "007",
        "merchant_name": "ACME",
        "merchant_state": "OR",
        "merchant_category": 5411,
    } | columns


def deposit(amount="10", account=1, **columns) -> dict:
    """Build a deposit row with the same defaults as `debit`."""
    return debit(amount, account, transaction_type="deposit", **columns)


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a transactions DataFrame. `tran_number` defaults to the row's 1-based position."""
    return create_df(
        spark,
        schemas.TRANSACTIONS,
        [{"tran_number": number} | row for number, row in enumerate(rows, 1)],
    )


def accounts(spark: SparkSession, *rows: dict | int) -> DataFrame:
    """Create an accounts DataFrame from dicts or account numbers. The holder's state defaults to Oregon."""
    records = [
        row if isinstance(row, dict) else {"account_number": row} for row in rows
    ]
    return create_df(
        spark,
        schemas.ACCOUNTS,
        [{"name": "Ada Quill", "state": "OR"} | record for record in records],
    )


def transaction_line(account=1, number=1, amount="10.00-", **fields) -> str:
    """Build a transaction feed line. The defaults are valid, but overrides are not validated."""
    defaults = {
        "account": account,
        "time": "05172023 08:04:09",
        "amount": amount,
        "post_date": "5182023",
        "merchant": "000042A",
        "descriptor": "ACME 12 SALEM ORUS",
        "category": 5411,
        "number": number,
    }
    return ",".join(map(str, (defaults | fields).values()))


def account_line(account=1, **fields) -> str:
    """Build an account feed line. The defaults are valid, but overrides are not validated."""
    # All personal details and identifiers are synthetic test data.
    defaults = {
        "last": "Quill",
        "first": "Ada",
        "street": "1 Test St",
        "unit": "",
        "city": "Salem",
        "state": "OR",
        "zip": "9730",
        "dob": "1/2/1980",
        "ssn": "000-00-1234",
        "email": "ada@mail.example",
        "mobile": "5550100000",
        "account": account,
    }
    return ",".join(map(str, (defaults | fields).values()))


def archive(spark: SparkSession, lines_by_file: Mapping[int, list[str]]) -> DataFrame:
    """Create a feed archive DataFrame, prepending a header to each file. File n arrives n days after `NOON`."""
    rows = [
        (file_id, line_number, NOON + timedelta(days=file_id), line)
        for file_id, lines in lines_by_file.items()
        for line_number, line in enumerate(["header", *lines], 1)
    ]
    return create_df(spark, schemas.FEED_ARCHIVE, rows)


def write_feed_file(path: Path, lines: list[str], line_ending: str = "\n") -> str:
    """Write a feed file with a header followed by `lines`, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_ending for line in ["header", *lines]).encode()
    )
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all), sorted nulls first. Return scalars if one column is named, otherwise tuples."""
    rows = df.select(*columns or df.columns).collect()
    sorted_rows = sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = spark.conf.getAll
    try:
        for key, value in changes.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key in changes:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Inject a crash just before a job commits to the named table, and assert that it occurs."""
    original_commit = Table._commit

    def commit_or_crash(table: Table, *args):
        if table.path.endswith(
            f"/{table_name}"
        ) and "quarantine" not in table.path.removesuffix(table_name):
            raise SimulatedCrash("staged stop")
        return original_commit(table, *args)

    with patch.object(Table, "_commit", commit_or_crash), pytest.raises(
        Exception, match="staged stop"
    ):
        yield
