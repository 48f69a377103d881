WITH accounts AS (
    SELECT account_number, known, home_state, n, count(*) AS transaction_count,
           sum(transaction_amount)::DECIMAL(20, 2) AS total_amount
    FROM {{screened_transactions}}
    GROUP BY ALL
), reasons AS (
    SELECT *, unnest(['unknown_account', 'no_home_state', 'no_debits', 'short_history']) AS reason,
           unnest([NOT known, known AND home_state IS NULL, n = 0, n BETWEEN 1 AND 5]) AS applies
    FROM accounts
)
SELECT account_number, reason, transaction_count, total_amount FROM reasons WHERE applies
