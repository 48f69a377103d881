WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY transaction_datetime, tran_number)
            - row_number() OVER (PARTITION BY account_number, location_alert
                                 ORDER BY transaction_datetime, tran_number) AS run
    FROM {{screened_transactions}}
    WHERE transaction_datetime IS NOT NULL
)
SELECT account_number, first(tran_number ORDER BY transaction_datetime, tran_number) AS first_tran_number,
       min(transaction_datetime) AS started_at, max(transaction_datetime) AS ended_at, count(*) AS transaction_count,
       sum(transaction_amount)::DECIMAL(20, 2) AS total_amount,
       count(DISTINCT strip_accents(upper(merchant_state))) AS state_count
FROM runs
WHERE location_alert
GROUP BY account_number, run
HAVING count(*) >= 2
