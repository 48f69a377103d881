"""Maintenance of the transactions table: file compaction and rollback of bad deliveries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.moments import Factor
from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.loading.loads import withdrawn_files, exclude_withdrawn_files
from cardsieve.loading.validation import DUPLICATE_KEY
from cardsieve.operators.ordered import OrderedGroups, running_count
from cardsieve.plans import merges, nightly
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.rules.baselines import DEFAULT_FACTOR
from cardsieve.schemas import LOAD_ORDER, TRANSACTION_KEY
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import MonthlyTable, new_label
from cardsieve.sources.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000


def summarize_file_layout(table: MonthlyTable) -> DataFrame:
    """Return `row_count`, `file_count`, `largest_file_rows` and whether file key ranges `overlap`, per `post_month`."""
    key = F.struct(*TRANSACTION_KEY)
    file_keys = table.read().select(
        post_month(), F.input_file_name().alias("file"), *TRANSACTION_KEY
    )
    file_stats = file_keys.groupBy("post_month", "file").agg(
        F.count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    # The window holds only one row per file, regardless of the partition's size.
    overlaps_previous = F.lag("high").over(
        Window.partitionBy("post_month").orderBy("low")
    ) >= F.col("low")
    return (
        file_stats.withColumn("overlaps", overlaps_previous)
        .groupBy("post_month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("rows").alias("largest_file_rows"),
            (F.count_if("overlaps") > 0).alias("overlap"),
        )
    )


def compact(
    warehouse: Warehouse,
    rows_per_file: int = ROWS_PER_FILE,
    factor: Factor = DEFAULT_FACTOR,
) -> int:
    """Compact the monthly partitions with too many, oversized or overlapping files. Return the number rewritten.

    A compacted partition has as few files as `rows_per_file` allows, with disjoint key ranges. Superseded files
    are then deleted if this process wrote them. Derived tables read the files written by each append, so any
    that exist are refreshed first, using `factor` for the amount rule.
    """
    table = warehouse.transactions
    min_file_count = F.ceil(F.col("row_count") / rows_per_file)
    needs_compaction = (
        F.col("overlap")
        | (F.col("largest_file_rows") > rows_per_file)
        | (F.col("file_count") >= 2 * min_file_count)
    )
    months = [
        row.post_month
        for row in summarize_file_layout(table).where(needs_compaction).collect()
    ]
    if not months:
        return 0
    if warehouse.append_table(nightly.ALERTS_TABLE).exists():
        nightly.screen_appended(warehouse, factor)
    ordered_groups = OrderedGroups.of(
        table.read_months(months).select("*", post_month()),
        ["post_month"],
        TRANSACTION_KEY,
    )
    file_number = F.expr(f"(place - 1) div {rows_per_file}")
    repartitioned = (
        ordered_groups.add(place=running_count())
        .rows.repartition("post_month", file_number)
        .drop("place")
    )
    sorted_rows = repartitioned.sortWithinPartitions("post_month", *TRANSACTION_KEY)
    table.rewrite(
        months,
        sorted_rows,
        nightly.COMPACTION_LABEL_PREFIX + new_label(),
        rows_per_file=rows_per_file,
    )

    if warehouse.append_table(merges.OPEN_ALERTS_TABLE).exists():
        merges.refresh_open_alerts(warehouse, factor)
    if warehouse.append_table("baselines").exists():
        refresh_baselines(warehouse)
    table.remove_superseded()
    return len(months)


def roll_back_files(warehouse: Warehouse, file_ids: Collection[int]) -> DataFrame:
    """Roll back the given appended files from the transactions table and exclude them from later loads.

    Each affected key falls back to its first line in another file, recovered from the quarantine. Returns the
    key of each deleted row, with the `action` "replaced" or "removed". A file that was merged as
    corrections cannot be rolled back; correct its rows again instead.
    """
    table = warehouse.transactions
    is_withdrawn = F.col("file_id").isin(list(file_ids))
    corrections = table.changes(
        *(
            label
            for label in table.labels()
            if label.startswith(merges.CORRECTIONS_LABEL_PREFIX)
        )
    )
    if not corrections.where(is_withdrawn & (F.col("sign") > 0)).isEmpty():
        raise ValueError("a file that was merged as corrections cannot be withdrawn")
    file_id_column = F.explode(F.lit(sorted(file_ids)).cast("array<long>")).alias(
        "file_id"
    )
    withdrawn_files(warehouse, TRANSACTION_FEED).append(
        warehouse.spark.range(0, 1, 1, 1).select(file_id_column), new_label()
    )

    deletes = materialize(table.read().where(is_withdrawn))
    inserts = table.written()
    if (quarantine := warehouse.quarantine(TRANSACTION_FEED.name)).exists():
        duplicates = (
            quarantine.read()
            .where(F.col("reason") == DUPLICATE_KEY)
            .select(*LOAD_ORDER, "line")
        )
        candidates = exclude_withdrawn_files(
            warehouse, TRANSACTION_FEED.check(duplicates)
        ).first_valid()
        inserts = materialize(candidates.join(deletes, TRANSACTION_KEY, "left_semi"))
    merges.replace_rows(table, deletes, inserts, f"withdrawal-{new_label()}")
    replaced_keys = inserts.select(*TRANSACTION_KEY, F.lit("replaced").alias("action"))
    return (
        deletes.select(*TRANSACTION_KEY)
        .join(replaced_keys, TRANSACTION_KEY, "left")
        .fillna({"action": "removed"})
    )
