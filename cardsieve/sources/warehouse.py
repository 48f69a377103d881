"""Storage layout for tables and reports. All jobs share it, so they can be chained."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardsieve.schemas import ACCOUNT_KEY, ACCOUNTS, TRANSACTIONS, with_lineage_fields
from cardsieve.sources import files
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import (
    AppendTable,
    KeyedTable,
    MonthlyTable,
    SnapshotTable,
)


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage with one subdirectory per table.

    The transactions and accounts tables can be seeded from external, read-only history.
    Their rows carry the lineage columns `file_id` and `line_number`, which may be null.
    """

    spark: SparkSession
    folder: str
    transaction_history: DataFrame | None = None
    account_history: DataFrame | None = None

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        transactions: DataFrame | None = None,
        accounts: DataFrame | None = None,
    ) -> Self:
        """Create a warehouse in scratch space, seeded with the given history, for trial runs."""
        return cls(spark, new_folder(spark, "warehouse"), transactions, accounts)

    @property
    def transactions(self) -> MonthlyTable:
        """The transactions table: one row per account and transaction number, shared by loads, corrections and rules."""
        return MonthlyTable(
            self.spark,
            self.path("transactions"),
            schema=with_lineage_fields(TRANSACTIONS),
            history=self.transaction_history,
            after_write=partial(self._refresh_name, "transactions"),
        )

    @property
    def accounts(self) -> KeyedTable:
        """The accounts table: one row per account."""
        return KeyedTable(
            self.spark,
            self.path("accounts"),
            ACCOUNT_KEY,
            schema=with_lineage_fields(ACCOUNTS),
            history=self.account_history,
            after_write=partial(self._refresh_name, "account_info"),
        )

    def publish_names(self, namespace: str) -> None:
        """Register `<namespace>.transactions` and `<namespace>.account_info` as persistent views.

        The views expose committed data to all sessions that share the catalog, and are refreshed after every write.
        """
        if not re.fullmatch(r"\w+(\.\w+)?", namespace):
            raise ValueError(
                f"a namespace is a plain name, optionally after that of a catalog, unlike {namespace!r}"
            )
        if not files.exists(self.spark, marker := self.path(f"namespaces/{namespace}")):
            files.touch(self.spark, marker)
        for view_name in ("transactions", "account_info"):
            self._refresh_name(view_name)

    def quarantine(self, feed_name: str) -> AppendTable:
        """Return the table of a feed's rejected lines and their rejection reasons."""
        return self.append_table(f"quarantine/{feed_name}")

    def report_path(self, name: str) -> str:
        """Return the directory of a text report."""
        return self.path(f"reports/{name}")

    def append_table(self, name: str) -> AppendTable:
        """Return the named append-only table."""
        return AppendTable(self.spark, self.path(name))

    def snapshot_table(self, name: str) -> SnapshotTable:
        """Return the named snapshot table, which each write fully overwrites."""
        return SnapshotTable(self.spark, self.path(name))

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return the named keyed table, whose rows are upserted by `key`."""
        return KeyedTable(self.spark, self.path(name), key)

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.folder.rstrip('/')}/{name}"

    def _refresh_name(self, view_name: str) -> None:
        table, schema = (
            (self.transactions, TRANSACTIONS)
            if view_name == "transactions"
            else (self.accounts, ACCOUNTS)
        )
        for namespace in files.find(self.spark, self.path("namespaces"), "*"):
            catalog_dir = (
                files.qualify_path(self.spark, self.path("catalog"))
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{catalog_dir}/{namespace}'"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{view_name} AS {table.statement(schema.names)}"
            )
