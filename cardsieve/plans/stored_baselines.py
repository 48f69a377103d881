"""Account baselines maintained incrementally from the transactions table, without rescanning its history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.moments import MOMENT_COLUMNS, merge_moments
from cardsieve.rules.baselines import debit_moments
from cardsieve.schemas import ACCOUNT_KEY
from cardsieve.sources.scratch import materialize
from cardsieve.sources.warehouse import Warehouse


def refresh_baselines(
    warehouse: Warehouse, before: str | None = None, accounts: DataFrame | None = None
) -> DataFrame:
    """Refresh and return the debit moments per account, optionally as of just before the write labelled `before`.

    Each baseline version has the label of the last write it covers. Only changes from later writes are read, each
    is applied exactly once, and only the affected accounts are written. Corrected or rolled-back debits are
    retracted exactly. `added_count` is the number of debits that the last refresh added to an account.
    `accounts` filters the result to the given accounts.
    """
    transactions = warehouse.transactions
    baselines = warehouse.keyed_table("baselines", ACCOUNT_KEY)
    write_labels = transactions.labels(before)
    if not write_labels:
        return debit_moments(transactions.written()).withColumn(
            "added_count", F.lit(0).cast("long")
        )
    if pending_labels := transactions.labels_since(baselines.labels(), before):
        audit_columns = {
            "added_count": F.lit(0).cast("long"),
            "refreshed_by": F.lit(write_labels[-1]),
        }
        if (
            baselines.labels()[-1:] != write_labels[: -len(pending_labels)][-1:]
            or pending_labels == write_labels
        ):
            # Recompute in full: there is either no baseline version to build on, or only a later one.
            baselines.replace(
                debit_moments(transactions.read(before)).withColumns(audit_columns),
                write_labels[-1],
            )
        else:
            signed_moments = {
                name: F.expr(f"if(sign > 0, {name}, -{name})")
                for name in MOMENT_COLUMNS
            }
            deltas = debit_moments(
                transactions.changes(*pending_labels), *ACCOUNT_KEY, "sign"
            ).withColumns(signed_moments)
            deltas = materialize(deltas.withColumn("added_count", F.col("value_count")))
            existing = baselines.rows_of(deltas).withColumns(audit_columns)
            merged = existing.unionByName(deltas, allowMissingColumns=True).groupBy(
                *ACCOUNT_KEY
            )
            merged = merged.agg(
                *merge_moments(), F.sum("added_count").alias("added_count")
            )
            merged = merged.withColumn("refreshed_by", audit_columns["refreshed_by"])
            baselines.update(merged.to(existing.schema.toNullable()), write_labels[-1])

    versions = [*baselines.labels(), None]
    next_version = versions[versions.index(write_labels[-1]) + 1]
    snapshot = (
        baselines.read(next_version)
        if accounts is None
        else baselines.rows_of(accounts, next_version)
    )
    added_count = F.when(
        F.col("refreshed_by") == write_labels[-1], F.col("added_count")
    ).otherwise(0)
    return (
        snapshot.where("value_count > 0")
        .withColumn("added_count", added_count)
        .drop("refreshed_by")
    )
