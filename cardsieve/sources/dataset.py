"""Input tables for the built-in queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve import schemas


@dataclass(frozen=True)
class Dataset:
    """A data directory with one Parquet file or directory per table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @cached_property
    def transactions(self) -> DataFrame:
        """Previously loaded transactions, one row per account and transaction number."""
        return self._read("card_transactions", schemas.TRANSACTIONS)

    @cached_property
    def accounts(self) -> DataFrame:
        """Previously loaded account holders, one row per account."""
        return self._read("account_info", schemas.ACCOUNTS)

    @cached_property
    def transaction_feed(self) -> DataFrame:
        """Archived raw lines of the transaction files received since `transactions` was loaded."""
        return self._read("transaction_feed", schemas.FEED_ARCHIVE)

    @cached_property
    def account_feed(self) -> DataFrame:
        """Archived raw lines of the account files received since `accounts` was loaded."""
        return self._read("account_feed", schemas.FEED_ARCHIVE)

    @cached_property
    def disputes(self) -> DataFrame:
        """Disputed charges with the bank's decision. May contain duplicate rows."""
        return self._read("disputes", schemas.DISPUTES)

    @cached_property
    def states(self) -> DataFrame:
        """Valid state codes and their neighboring states."""
        return self._read("state_codes", schemas.STATES)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
