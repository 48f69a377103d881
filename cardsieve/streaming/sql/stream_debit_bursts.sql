WITH marked AS (
    SELECT *, transaction_datetime > lag(transaction_datetime) OVER timeline + INTERVAL 600 SECOND AS after_pause
    FROM {{timed_debits}}
    WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_datetime)
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_number ORDER BY transaction_datetime) AS run
    FROM marked
)
SELECT account_number, min(transaction_datetime) AS started_at, max(transaction_datetime) AS ended_at,
       count(*) AS debit_count, sum(transaction_amount)::DECIMAL(20, 2) AS debit_total
FROM runs
GROUP BY account_number, run
HAVING count(*) >= 4
