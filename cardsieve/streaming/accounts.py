"""Streaming upsert of raw account files, which may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.loading.feeds import ACCOUNT_FEED
from cardsieve.loading.loads import quarantine
from cardsieve.loading.validation import CheckedLines
from cardsieve.operators.keys import upsert
from cardsieve.schemas import ACCOUNT_KEY, ACCOUNTS, LOAD_ORDER
from cardsieve.streaming.job import FeedStream


@dataclass
class AccountUpsert(FeedStream):
    """Upserts the latest valid line for each account.

    Rows are versioned by load order, so an older file cannot overwrite data from a newer one.
    """

    name = "account-upsert"
    feed = ACCOUNT_FEED

    def process_lines(self, checked_lines: CheckedLines, label: str) -> None:
        accounts = self.warehouse.accounts
        quarantine(self.warehouse, ACCOUNT_FEED, checked_lines.invalid(), label)
        if label not in accounts.labels():
            existing_df = accounts.rows_of(checked_lines.valid())
            merged_df = upsert(
                existing_df,
                checked_lines.last_valid(),
                ACCOUNT_KEY,
                origin=LOAD_ORDER,
                version=LOAD_ORDER,
            )
            accounts.update(merged_df.drop("action"), label)

    def result(self) -> DataFrame:
        return self.warehouse.accounts.read().select(
            *ACCOUNTS.names, F.col("file_id").alias("source_file_id")
        )
