"""Write validated feed lines: initial loads, incremental appends and quarantined rejects."""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.loading.validation import CheckedLines, Feed, delivery_label
from cardsieve.sources import scratch
from cardsieve.sources.tables import INITIAL_LOAD, AppendTable, Step, Table
from cardsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine(
    warehouse: Warehouse, feed: Feed, refused: DataFrame, label: str
) -> DataFrame:
    """Quarantine rejected lines once per label and return them. Only counts are logged, never line content."""
    # Each task rejects only a few lines, so rebalance to avoid writing many small files.
    quarantined = warehouse.quarantine(feed.name).append(
        refused.hint("rebalance"), label
    )
    if log.isEnabledFor(logging.INFO):
        counts = dict(sorted(quarantined.groupBy("reason").count().collect()))
        log.info(
            "%s feed, %s: refused %d lines %s",
            feed.name,
            label,
            sum(counts.values()),
            counts,
        )
    return quarantined


def load_feed(warehouse: Warehouse, table: Table, feed: Feed, path: str) -> bool:
    """Create `table` from the files at `path` if it does not exist. Return whether this call loaded it."""
    if needs_load := not table.exists():
        with scratch.scope(warehouse.spark):
            _commit_delivery(
                warehouse, table, feed.check_files(warehouse.spark, path), INITIAL_LOAD
            )
    log.info(
        "%s table: %s",
        feed.name,
        "loaded" if needs_load else "exists and is left as it is",
    )
    return needs_load


def withdrawn_files(warehouse: Warehouse, feed: Feed) -> AppendTable:
    """Return the table of the feed's withdrawn `file_id` values, which must not be reloaded."""
    return warehouse.append_table(f"withdrawn_files/{feed.name}_feed")


def exclude_withdrawn_files(
    warehouse: Warehouse, checked: CheckedLines
) -> CheckedLines:
    """Filter out lines from the files listed in `withdrawn_files`."""
    withdrawn = withdrawn_files(warehouse, checked.feed)
    return checked.without_files(withdrawn.read()) if withdrawn.exists() else checked


def append_delivery(
    warehouse: Warehouse,
    table: AppendTable,
    checked: CheckedLines,
    label: str,
    *pre_commit_steps: Step,
) -> DataFrame:
    """Append lines with new keys to `table` and quarantine the rest. Idempotent per label.

    `pre_commit_steps` are additional writes that must finish before the table write commits. Returns the appended
    rows even if an earlier attempt wrote them, so an interrupted job can resume from here.
    """
    if label not in table.labels():
        with scratch.scope(warehouse.spark):
            _commit_delivery(
                warehouse,
                table,
                exclude_withdrawn_files(warehouse, checked),
                label,
                *pre_commit_steps,
            )
    return table.written(label)


def append_transactions(warehouse: Warehouse, checked: CheckedLines) -> int:
    """Append a delivery to the transactions table and return the number of rows added.

    Files already loaded with the same ID and checksum are skipped, so deliveries may overlap.
    """
    spark = warehouse.spark
    table = warehouse.transactions
    manifest = warehouse.append_table("delivered_files")
    checksums = checked.checksums()
    columns = {"file_id": list(checksums), "checksum": list(checksums.values())}
    incoming_files = spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    # The manifest commits first, so an entry is valid only once the table has committed the same label.
    if committed_labels := set(manifest.labels()) & set(table.labels()):
        duplicate_files = incoming_files.intersect(manifest.written(*committed_labels))
        for row in duplicate_files.collect():
            del checksums[row.file_id]
        checked = checked.without_files(duplicate_files)
        incoming_files = incoming_files.subtract(duplicate_files)

    added_count, label = 0, delivery_label(checksums)
    if label not in table.labels() and (checksums or not committed_labels):
        write_manifest = partial(manifest.append, incoming_files.coalesce(1), label)
        added_count = append_delivery(
            warehouse, table, checked, label, write_manifest
        ).count()
    log.info("transactions table: added %d rows", added_count)
    return added_count


def _commit_delivery(
    warehouse: Warehouse, table: Table, checked: CheckedLines, label: str, *steps: Step
) -> None:
    """Write accepted and rejected lines. The table commit marks the whole delivery as complete for restarts."""
    accepted, rejected = checked.admit(table.read() if table.exists() else None)
    quarantine_table = warehouse.quarantine(checked.feed.name)
    # An interrupted run or a merge may have quarantined some of these lines under another label.
    if other_labels := set(quarantine_table.labels()) - {label, *table.labels()}:
        rejected = rejected.subtract(quarantine_table.written(*other_labels))
    table.write(
        accepted,
        label,
        partial(quarantine, warehouse, checked.feed, rejected, label),
        *steps,
    )
