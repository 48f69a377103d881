"""Reports from ad hoc Spark SQL queries.

Two differences from other databases can silently change results: `std` and `stddev` return the sample standard
deviation, so use `stddev_pop`; and strings are compared exactly, unless the views are registered with `ignore_case`.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.text import collate_case_accent_insensitive
from cardsieve.sources.reports import ReportMode, write_report

log = logging.getLogger(__name__)

# The amount rule in SQL, as a template for custom queries. It uses integer cents centered on the account's rounded
# mean, so an amount exactly on the threshold is not flagged and no product overflows 38 digits. The first
# REBALANCE lets Spark split the join for a skewed account, and the second stops the sort from running that join twice.
AMOUNT_RULE_STATEMENT = """
WITH amounts AS (
    SELECT *, CAST(transaction_amount * 100 AS DECIMAL(18, 0)) AS cents FROM transactions
), sums AS (
    SELECT account_number, count(*) AS n, sum(cents) AS total, sum(cents * cents) AS squares,
           CAST(sum(cents) DIV count(*) AS DECIMAL(38, 0)) AS centre
    FROM amounts
    WHERE transaction_type = 'debit'
    GROUP BY account_number
), baselines AS (
    SELECT /*+ REBALANCE */
           account_number, name, n, centre, total - n * centre AS r, squares - centre * (total + r) AS s
    FROM sums JOIN account_info USING (account_number)
), alerts AS (
    SELECT /*+ REBALANCE */
           name AS Name, account_number AS AccountNumber, tran_number AS TransactionNumber,
           merchant_name AS Merchant, transaction_amount AS TransactionAmount
    FROM amounts JOIN baselines USING (account_number)
    WHERE n * greatest(least(4 * s - (cents - centre) * (n * (cents - centre) - 2 * r), 5 * n), -1) < 5 * r * r
)
SELECT * FROM alerts ORDER BY AccountNumber, TransactionNumber
"""

# Totals and location alert counts for every account in either table. Transactions are pre-aggregated by state
# before the join to holders, so a high-volume account contributes few rows to the join.
ACCOUNT_TOTALS_STATEMENT = """
WITH spending AS (
    SELECT account_number, merchant_state, count(*) AS n, sum(transaction_amount) AS amount
    FROM transactions GROUP BY ALL
), holders AS (
    SELECT account_number, count(*) AS holder_rows, max(name) AS name, max(state) AS state
    FROM account_info GROUP BY ALL
)
SELECT account_number, coalesce(holder_rows, 0) AS holder_rows, name, state, coalesce(sum(n), 0) AS transaction_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS total_amount,
       coalesce(sum(n) FILTER (WHERE merchant_state COLLATE UNICODE_CI_AI != state), 0) AS location_alerts
FROM spending FULL JOIN holders USING (account_number)
GROUP BY ALL
"""


def register_views(
    transactions: DataFrame, accounts: DataFrame, ignore_case: bool = False
) -> None:
    """Register the two tables as the temporary views `transactions` and `account_info`.

    With `ignore_case`, string columns use a case- and accent-insensitive collation to compare, group and sort.
    """
    for view_name, df in {
        "transactions": transactions,
        "account_info": accounts,
    }.items():
        string_columns = [
            name for name, dtype in df.dtypes if ignore_case and dtype == "string"
        ]
        df.withColumns(
            {name: collate_case_accent_insensitive(df[name]) for name in string_columns}
        ).createOrReplaceTempView(view_name)


def write_sql_report(
    spark: SparkSession,
    statement: str,
    path: str,
    headers: Sequence[str] | None = None,
    mode: ReportMode = "replace",
) -> None:
    """Write the result of `statement` as a report, preserving row order. A failed query leaves the old report intact."""
    if re.search(r"\b(std|stddev)\s*\(", statement, re.IGNORECASE):
        log.warning(
            "std and stddev give the sample deviation here; the amount rule uses stddev_pop"
        )
    write_report(spark.sql(statement), path, headers, mode)
