"""The main job: load both feeds, apply both rules, and write one report per rule."""

from pyspark.sql import SparkSession

from cardsieve.functions.moments import Factor, as_ratio
from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.loading.loads import load_feed
from cardsieve.rules.baselines import DEFAULT_FACTOR
from cardsieve.rules.screening import (
    AMOUNT_RULE,
    LOCATION_RULE,
    REPORT_TITLES,
    amount_outliers,
    location_mismatches,
    write_alert_report,
)
from cardsieve.session import run_concurrently
from cardsieve.sources import files, scratch
from cardsieve.sources.reports import preview_report
from cardsieve.sources.warehouse import Warehouse


def screen_feeds(
    spark: SparkSession,
    transactions_path: str,
    accounts_path: str,
    output_folder: str,
    factor: Factor = DEFAULT_FACTOR,
    preview_rows: int = 0,
) -> Warehouse:
    """Load the transaction and account files into `output_folder` and screen the stored tables.

    Existing tables are neither reloaded nor appended to, and both reports are overwritten, so the job is safe to
    rerun after a failure at any point. Set `preview_rows` to print the first rows of each report.
    """
    as_ratio(factor)
    for path in (transactions_path, accounts_path):
        files.require_exists(spark, path)
    warehouse = Warehouse(spark, output_folder)
    load_specs = [
        (warehouse.transactions, TRANSACTION_FEED, transactions_path),
        (warehouse.accounts, ACCOUNT_FEED, accounts_path),
    ]
    run_concurrently(spark, lambda spec: load_feed(warehouse, *spec), load_specs)
    write_reports(warehouse, factor)
    if preview_rows:
        for rule in REPORT_TITLES:
            print(
                preview_report(spark, warehouse.report_path(rule), preview_rows),
                end="\n\n",
            )
    return warehouse


def write_reports(warehouse: Warehouse, factor: Factor = DEFAULT_FACTOR) -> None:
    """Screen the stored tables and overwrite each rule's report."""
    transactions = warehouse.transactions.read()
    accounts = warehouse.accounts.read()
    alerts_by_rule = {
        AMOUNT_RULE: amount_outliers(transactions, accounts, factor),
        LOCATION_RULE: location_mismatches(transactions, accounts),
    }

    def write_rule_report(rule: str) -> None:
        write_alert_report(alerts_by_rule[rule], rule, warehouse.report_path(rule))

    with scratch.scope(warehouse.spark):
        run_concurrently(warehouse.spark, write_rule_report, alerts_by_rule)
