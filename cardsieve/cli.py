"""Command-line interface. Run `cardsieve <command> --help` for usage."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cardsieve.catalog import all_queries
from cardsieve.functions.moments import as_ratio
from cardsieve.loading.feeds import ACCOUNT_FEED, TRANSACTION_FEED
from cardsieve.loading.replay import replay_quarantine
from cardsieve.plans import database_job, merges, sql_reports, upkeep
from cardsieve.plans.nightly import screen_appended, screen_deliveries
from cardsieve.plans.resumable_load import ResumableLoad
from cardsieve.plans.screening_job import screen_feeds
from cardsieve.review.exports import export_masked_alerts
from cardsieve.rules.baselines import DEFAULT_FACTOR
from cardsieve.rules.screening import screen
from cardsieve.session import create_session
from cardsieve.sources import scratch
from cardsieve.sources.database import URL_SETTING, Database
from cardsieve.sources.reports import preview_report
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.accounts import AccountUpsert
from cardsieve.streaming.health import FeedHealth
from cardsieve.streaming.monitors import (
    DebitBursts,
    DisputeMatches,
    LocationAlertWindows,
)
from cardsieve.streaming.transactions import (
    LateTransactions,
    RunningAmountAlerts,
    Screening,
    TransactionIngest,
)

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    job.name: job
    for job in (
        TransactionIngest,
        Screening,
        RunningAmountAlerts,
        LateTransactions,
        AccountUpsert,
        LocationAlertWindows,
        DebitBursts,
        DisputeMatches,
        FeedHealth,
    )
}

SHARED_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the tables and reports",
    },
    "--transactions": {
        "required": True,
        "help": "a transaction file, or a folder of them",
    },
    "--accounts": {"required": True, "help": "an account file, or a folder of them"},
    "--landing": {"required": True, "help": "the folder in which files arrive"},
    "--factor": {
        "type": as_ratio,
        "default": DEFAULT_FACTOR,
        "help": "deviations beyond which an amount is flagged",
    },
    "--preview": {
        "type": int,
        "default": 0,
        "metavar": "ROWS",
        "help": "print this many rows of each report",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then clean up its scratch directories."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = create_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    with scratch.scope(spark):
        options.command(spark, options)


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed options expose the subcommand's handler as `command`."""
    parser = ArgumentParser(
        prog="cardsieve", description="Screen card transactions on Apache Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master URL, if spark-submit gives none"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *shared_options: str, **parser_kwargs
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, **parser_kwargs
        )
        subparser.set_defaults(command=command)
        for option in shared_options:
            subparser.add_argument(option, **SHARED_OPTIONS[option])
        return subparser

    add_command(
        "screen",
        _run_screen,
        "--transactions",
        "--accounts",
        "--warehouse",
        "--factor",
        "--preview",
    )
    add_command("nightly", _run_nightly, "--transactions", "--warehouse", "--factor")
    add_command("merge-accounts", _run_merge_accounts, "--accounts", "--warehouse")
    add_command(
        "merge-corrections",
        _run_merge_corrections,
        "--transactions",
        "--warehouse",
        "--factor",
    )
    add_command("replay-quarantine", _run_replay_quarantine, "--warehouse")

    withdraw = add_command("withdraw", _run_withdraw, "--warehouse")
    withdraw.add_argument("file_ids", nargs="+", type=int, metavar="file_id")

    compact = add_command("compact", _run_compact, "--warehouse", "--factor")
    compact.add_argument("--rows-per-file", type=int, default=upkeep.ROWS_PER_FILE)

    publish = add_command("publish", _run_publish, "--warehouse")
    publish.add_argument("namespace")

    database = add_command("database", _run_database, "--factor")
    database.add_argument(
        "--warehouse",
        help="first load the tables that the database lacks from this warehouse",
    )
    database.add_argument(
        "--transactions",
        help="then append the new keys of these files; needs --warehouse",
    )
    database.add_argument("--accounts", help="likewise, for account files")

    load = add_command("load", _load, "--landing", "--warehouse", "--factor")
    load.add_argument(
        "--screen",
        action="store_true",
        help="then screen what was added, as the nightly job does",
    )

    export = add_command("export", _run_export, "--warehouse", "--factor")
    export.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="a file with the secret behind the pseudonyms",
    )
    export.add_argument("--output", required=True, help="a new folder for the export")

    rescreen = add_command("rescreen", _run_rescreen, "--warehouse", "--factor")
    rescreen.add_argument(
        "--label", required=True, help="the name of this run, such as its date"
    )

    sql = add_command("sql", _run_sql, "--warehouse", "--preview")
    sql.add_argument(
        "statement",
        type=Path,
        help="a file with a query over `transactions` and `account_info`",
    )
    sql.add_argument("--report", required=True, help="the name of the report to write")
    sql.add_argument(
        "--titles", nargs="+", help="one title per column, instead of the column names"
    )
    sql.add_argument(
        "--append",
        action="store_true",
        help="add the rows to the report instead of replacing it",
    )
    sql.add_argument(
        "--ignore-case",
        action="store_true",
        help="compare all texts without regard to case and accents",
    )

    stream = add_command("stream", _run_stream, "--landing", "--warehouse")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often: '5 minutes'",
    )

    listing = "\n".join(
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    query = add_command(
        "query",
        _run_query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def _run_screen(spark: SparkSession, options: Namespace) -> None:
    """Load both feeds, apply the amount and location rules, and write one report for each."""
    screen_feeds(
        spark,
        options.transactions,
        options.accounts,
        options.warehouse,
        options.factor,
        options.preview,
    )


def _run_nightly(spark: SparkSession, options: Namespace) -> None:
    """Append newly delivered transaction files and add their alerts to the alert table."""
    validated = TRANSACTION_FEED.check_files(spark, options.transactions)
    screen_deliveries(Warehouse(spark, options.warehouse), validated, options.factor)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load transaction files from a landing directory, skipping those already fully loaded."""
    warehouse = Warehouse(spark, options.warehouse)
    ResumableLoad(warehouse, options.landing).run_until_done()
    if options.screen:
        screen_appended(warehouse, options.factor)


def _run_merge_accounts(spark: SparkSession, options: Namespace) -> None:
    """Merge newly delivered account files into the accounts table."""
    merges.merge_accounts(
        Warehouse(spark, options.warehouse),
        ACCOUNT_FEED.check_files(spark, options.accounts),
    )


def _run_merge_corrections(spark: SparkSession, options: Namespace) -> None:
    """Upsert new, late-arriving and corrected transactions, then refresh baselines and open alerts."""
    warehouse = Warehouse(spark, options.warehouse)
    merges.merge_corrections(
        warehouse, TRANSACTION_FEED.check_files(spark, options.transactions)
    )
    merges.refresh_open_alerts(warehouse, options.factor)


def _run_replay_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Reprocess and append transaction lines that were quarantined only for format errors."""
    replay_quarantine(Warehouse(spark, options.warehouse))


def _run_withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back transaction files that were delivered in error."""
    upkeep.roll_back_files(Warehouse(spark, options.warehouse), options.file_ids)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the transactions table and print the superseded directories."""
    warehouse = Warehouse(spark, options.warehouse)
    upkeep.compact(warehouse, options.rows_per_file, options.factor)
    print(*warehouse.transactions.superseded(), sep="\n")


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Register the warehouse tables under persistent names in a namespace of the session's catalog."""
    Warehouse(spark, options.warehouse).publish_names(options.namespace)


def _run_rescreen(spark: SparkSession, options: Namespace) -> None:
    """Rescreen the full transaction history and mark each alert as raised, kept or cleared."""
    merges.rescreen(Warehouse(spark, options.warehouse), options.label, options.factor)


def _run_database(spark: SparkSession, options: Namespace) -> None:
    """Screen the tables in the database at spark.cardsieve.jdbc.url and write the alerts back to it."""
    if not spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"set {URL_SETTING} to the database")
    if (options.transactions or options.accounts) and not options.warehouse:
        raise SystemExit("appending needs --warehouse, which holds the quarantine")
    database = Database.from_session(spark)
    if options.warehouse:
        warehouse = Warehouse(spark, options.warehouse)
        for feed, table, path in (
            (TRANSACTION_FEED, warehouse.transactions, options.transactions),
            (ACCOUNT_FEED, warehouse.accounts, options.accounts),
        ):
            database_job.load_once(database, warehouse, feed, table.read_or_empty())
            if path:
                database_job.append_delivery(
                    database, warehouse, feed.check_files(spark, path)
                )
    database_job.screen_database(spark, database, options.factor)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the warehouse tables and write the result as a fixed-width report."""
    warehouse = Warehouse(spark, options.warehouse)
    path = warehouse.report_path(options.report)
    mode = "append" if options.append else "replace"
    sql_reports.register_views(
        warehouse.transactions.read(), warehouse.accounts.read(), options.ignore_case
    )
    sql_reports.write_sql_report(
        spark, options.statement.read_text(encoding="utf-8"), path, options.titles, mode
    )
    if options.preview:
        print(preview_report(spark, path, options.preview))


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export alerts for the full transaction history with PII pseudonymized, one directory per rule."""
    warehouse = Warehouse(spark, options.warehouse)
    secret = options.secret_file.read_text(encoding="utf-8").strip()
    if not secret:
        raise SystemExit(f"{options.secret_file} is empty")
    accounts_df = warehouse.accounts.read()
    screened_df = screen(warehouse.transactions.read(), accounts_df, options.factor)
    export_masked_alerts(screened_df, accounts_df, secret, options.output)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the available files, or keep polling the landing directory."""
    job = STREAM_JOBS[options.job](Warehouse(spark, options.warehouse), options.landing)
    job.start(options.every).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
