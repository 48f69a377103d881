"""Batch jobs that run in a temporary warehouse against the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import post_month
from cardsieve.functions.transactions import sum_amounts
from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.loading.loads import append_transactions
from cardsieve.operators.joins import lookup_join
from cardsieve.plans import merges, sql_reports, upkeep
from cardsieve.plans.nightly import screen_deliveries
from cardsieve.plans.screening_job import screen_feeds
from cardsieve.plans.stored_baselines import refresh_baselines
from cardsieve.rules.baselines import baseline_stat_columns
from cardsieve.rules.screening import ALERT_KEY, AMOUNT_RULE, REPORT_TITLES
from cardsieve.schemas import ACCOUNT_KEY, TRANSACTION_KEY, TRANSACTIONS
from cardsieve.session import run_concurrently
from cardsieve.sources.database import Database, using_database
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.feed_files import restored
from cardsieve.sources.reports import read_report, read_reports
from cardsieve.sources.scratch import materialize, new_folder
from cardsieve.sources.tables import new_label
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.replay import split_into_batches

WITHDRAWN_DAYS = (date(2024, 9, 12), date(2024, 9, 13))


def screen_feeds_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the screening job end to end and return the lines of both reports.

    Both feeds are restored as text files, loaded into new tables and screened. The result is read back from the
    output: for each `report`, a header line followed by one padded line per alert in key order.
    """
    dataset = Dataset(spark, data_dir)
    transaction_files, account_files = run_concurrently(
        spark, restored, [dataset.transaction_feed, dataset.account_feed]
    )
    warehouse = screen_feeds(
        spark, transaction_files, account_files, new_folder(spark, "output")
    )
    return read_reports(spark, [warehouse.report_path(rule) for rule in REPORT_TITLES])


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the amount rule as an ad hoc SQL query and return the report lines.

    Analysts use the same job for their own queries over `transactions` and `account_info`. Line 1 is the
    header, and null values are rendered as NULL.
    """
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "report")
    sql_reports.register_views(dataset.transactions, dataset.accounts)
    sql_reports.write_sql_report(
        spark, sql_reports.AMOUNT_RULE_STATEMENT, path, REPORT_TITLES[AMOUNT_RULE]
    )
    return read_report(spark, path)


def screen_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on the feed files and return its alerts, each traceable to its source file.

    Each new transaction is screened once, against the stored debits plus those loaded up to its own file. Later
    files never change an alert, so a backfill over many nights matches the individual nightly runs.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.transactions, dataset.accounts)
    return screen_deliveries(
        warehouse, TRANSACTION_FEED.check(dataset.transaction_feed).materialized()
    )


def baseline_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored baselines with the feed's new debits and return the result.

    Only new amounts are read, but the statistics match a full recomputation. Redelivered keys are ignored, and
    `added_count` is the number of debits added to each account.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.transactions)
    refresh_baselines(warehouse)
    append_transactions(
        warehouse, TRANSACTION_FEED.check(dataset.transaction_feed).materialized()
    )
    refreshed = refresh_baselines(warehouse).withColumns(baseline_stat_columns())
    return refreshed.select(
        "account_number",
        "debit_count",
        "added_count",
        "debit_total",
        "mean_amount",
        "std_amount",
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account feed and return every stored account with its merge action.

    Screening needs current home states. An account's last valid line overwrites its whole row, blanks included, and
    accounts missing from the feed are retained. `action` is "inserted", "updated" or "unchanged".
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, accounts=dataset.accounts)
    return merges.merge_accounts(
        warehouse, ACCOUNT_FEED.check(dataset.account_feed).materialized()
    )


def upsert_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions and return the table, partitioned by posting month.

    Unlike a load, this keeps the last valid line per key, which may move the row to another partition. Unchanged
    partitions are not rewritten. `action` is "inserted", "updated" or "unchanged".
    """
    dataset = Dataset(spark, data_dir)
    return merges.merge_corrections(
        _create_seeded_warehouse(dataset),
        TRANSACTION_FEED.check(dataset.transaction_feed).materialized(),
    )


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed as corrections in two batches and return each account's baseline and alert counts.

    A corrected row's old values are fully retracted, so alerts on the account's other transactions may change too.
    `raised_count` and `cleared_count` compare the final alerts with the initial ones.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.transactions, dataset.accounts)
    initial_alerts = final_alerts = materialize(merges.refresh_open_alerts(warehouse))
    for batch in split_into_batches(dataset.transaction_feed, F.col("file_id")):
        merges.merge_corrections(
            warehouse, TRANSACTION_FEED.check(batch).materialized()
        )
        final_alerts = merges.refresh_open_alerts(warehouse)

    correction_counts = merges.count_corrected_rows(warehouse.transactions)
    stat_columns = {
        name: baseline_stat_columns()[name]
        for name in ("debit_count", "debit_total", "std_amount")
    }
    baselines = (
        refresh_baselines(warehouse)
        .withColumns(stat_columns)
        .select(*ACCOUNT_KEY, *stat_columns)
    )
    count_conditions = {
        "amount_alerts": F.col("holds") & (F.col("rule") == AMOUNT_RULE),
        "location_alerts": F.col("holds") & (F.col("rule") != AMOUNT_RULE),
        "raised_count": F.isnull("held"),
        "cleared_count": F.isnull("holds"),
    }
    alerts = initial_alerts.withColumn("held", F.lit(True)).join(
        final_alerts.withColumn("holds", F.lit(True)), ALERT_KEY, "full"
    )
    alerts = alerts.groupBy(*ACCOUNT_KEY).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    accounts = correction_counts.join(baselines, ACCOUNT_KEY, "left").join(
        alerts, ACCOUNT_KEY, "left"
    )
    return accounts.fillna(0, ["debit_count", "debit_total", *count_conditions])


def delivery_rollback(
    spark: SparkSession, data_dir: str, received_dates: Sequence[date] = WITHDRAWN_DAYS
) -> DataFrame:
    """Append the feed, roll back the files received on `received_dates`, and return the outcome for every key.

    The table ends up as if those files had never been loaded. `action` is "kept", "replaced" if a line from another
    file now supplies the row, or "removed", in which case only the key is populated.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.transactions)
    append_transactions(
        warehouse, TRANSACTION_FEED.check(dataset.transaction_feed).materialized()
    )
    rollback_files = (
        dataset.transaction_feed.where(
            F.col("received_at").cast("date").isin(*received_dates)
        )
        .select("file_id")
        .distinct()
    )
    actions = upkeep.roll_back_files(
        warehouse, [row.file_id for row in rollback_files.collect()]
    )
    transactions = warehouse.transactions.read()
    return (
        transactions.join(actions, TRANSACTION_KEY, "full")
        .select(*transactions.columns, "action")
        .fillna({"action": "kept"})
    )


def table_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = upkeep.ROWS_PER_FILE
) -> DataFrame:
    """Append two batches, compact the table, and return totals and file statistics per posting month.

    Each append leaves small files in the partitions it touches, which slows later scans. Compaction changes no rows.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(dataset)
    for batch in split_into_batches(dataset.transaction_feed, F.col("file_id")):
        append_transactions(warehouse, TRANSACTION_FEED.check(batch).materialized())
    table = warehouse.transactions
    layout_before = materialize(
        upkeep.summarize_file_layout(table).select(
            "post_month", F.col("file_count").alias("files_before")
        )
    )
    upkeep.compact(warehouse, rows_per_file)
    layout_after = upkeep.summarize_file_layout(table).selectExpr(
        "post_month", "file_count AS files_after", "largest_file_rows"
    )
    by_month = table.read().groupBy(post_month())
    totals = by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*ACCOUNT_KEY).alias("account_count"),
        sum_amounts().alias("total_amount"),
    )
    return lookup_join(
        lookup_join(totals, layout_before, ["post_month"], match_nulls=True),
        layout_after,
        ["post_month"],
        match_nulls=True,
    )


def publish_named_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish both tables to the catalog and return account totals, queried by table name from a separate session.

    The tables are registered in `namespace` (a new one by default) before both feeds are ingested, so the result
    shows that the catalog entries reflect later writes.
    """
    dataset = Dataset(spark, data_dir)
    namespace = namespace or f"cardsieve_{new_label()}"
    warehouse = _create_seeded_warehouse(dataset)
    warehouse.accounts.load_once(lambda: dataset.accounts)
    warehouse.publish_names(namespace)
    append_transactions(
        warehouse, TRANSACTION_FEED.check(dataset.transaction_feed).materialized()
    )
    merges.merge_accounts(
        warehouse, ACCOUNT_FEED.check(dataset.account_feed).materialized()
    )

    analyst_session = spark.newSession()
    analyst_session.catalog.setCurrentDatabase(namespace)
    totals = analyst_session.sql(sql_reports.ACCOUNT_TOTALS_STATEMENT)
    path = new_folder(spark, "totals")
    totals.write.parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def alert_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds, rescreen the full history, and return the merged alert table.

    New debits shift baselines and holders change address, so old transactions can gain or lose alerts. `status` is
    "raised", "kept" or "cleared"; cleared alerts are retained for the audit trail.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, dataset.transactions, dataset.accounts)
    merges.rescreen(warehouse, "before-feeds")
    append_transactions(
        warehouse, TRANSACTION_FEED.check(dataset.transaction_feed).materialized()
    )
    merges.merge_accounts(
        warehouse, ACCOUNT_FEED.check(dataset.account_feed).materialized()
    )
    return merges.rescreen(warehouse, "after-feeds")


def _create_seeded_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse with its own copy of the transactions, partitioned by posting month."""
    warehouse = Warehouse.temporary(dataset.spark)
    warehouse.transactions.load_once(lambda: dataset.transactions)
    return warehouse
