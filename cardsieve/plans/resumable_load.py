"""Incremental loading of transaction files from a landing folder, resumable after an interrupted run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.loading.loads import append_delivery
from cardsieve.sources.feed_files import (
    list_feed_files,
    require_distinct_load_positions,
)
from cardsieve.sources.lines import scan_lines
from cardsieve.sources.scratch import materialize, scope
from cardsieve.sources.warehouse import Warehouse

DEFAULT_FILES_PER_RUN = 10_000


@dataclass(frozen=True)
class LoadRun:
    """The files claimed by one run and the label that identifies its writes."""

    label: str
    paths: list[str]


class ResumableLoad:
    """Appends each new key's first valid line to the warehouse's transactions exactly once.

    A run records the files it claims before writing any data, and marks them as finished last. A run that
    finds an unfinished claim retries the same files under the same label, so committed writes are skipped
    and only the remaining ones are repeated.
    """

    def __init__(self, warehouse: Warehouse, landing_folder: str) -> None:
        self.warehouse = warehouse
        self.landing_folder = landing_folder
        self.claimed_files = warehouse.append_table("claimed_files")
        self.finished_files = warehouse.append_table("finished_files")

    def run(self, max_files: int = DEFAULT_FILES_PER_RUN) -> int:
        """Resume an unfinished run or load the next files in order. Return the file count, or 0 if none are pending."""
        run = self.claim(max_files)
        if run is None:
            return 0
        self.store(run)
        self.finished_files.append(self.claimed_files.written(run.label), run.label)
        return len(run.paths)

    def run_until_done(self, max_files: int = DEFAULT_FILES_PER_RUN) -> DataFrame:
        """Load all pending files and return the table, which is empty if nothing has ever been loaded."""
        while self.run(max_files):
            pass
        return self.warehouse.transactions.read_or_empty()

    def claim(self, max_files: int = DEFAULT_FILES_PER_RUN) -> LoadRun | None:
        """Durably record which files to load, or reuse an unfinished claim. This is the first step of a run."""
        claim_labels = self.claimed_files.labels()
        if not claim_labels or claim_labels[-1] in self.finished_files.labels():
            pending_files = list_feed_files(self.warehouse.spark, self.landing_folder)
            if claim_labels:
                pending_files = pending_files.join(
                    self.finished_files.read(), "file_path", "left_anti"
                )
                require_distinct_load_positions(
                    pending_files, self.finished_files.read()
                )
            batch_files = materialize(
                pending_files.orderBy("file_id", "first_line").limit(max_files)
            )
            if batch_files.isEmpty():
                return None
            claim_labels.append(f"run-{len(claim_labels) + 1}")
            self.claimed_files.append(batch_files, claim_labels[-1])
        return LoadRun(
            claim_labels[-1],
            [
                row.file_path
                for row in self.claimed_files.written(claim_labels[-1]).collect()
            ],
        )

    def store(self, run: LoadRun) -> None:
        """Write the valid rows and rejected lines of the claimed files. This is the second step of a run."""
        with scope(self.warehouse.spark):
            validated = TRANSACTION_FEED.check_scanned(
                scan_lines(self.warehouse.spark.read, run.paths)
            )
            append_delivery(
                self.warehouse, self.warehouse.transactions, validated, run.label
            )
