WITH histories AS (
    SELECT *, count(debit) OVER before AS n, sum(debit) OVER before AS s, sum(debit * debit) OVER before AS q
    FROM {{transactions_in_cents}}
    WHERE transaction_datetime IS NOT NULL
    WINDOW before AS (PARTITION BY account_number ORDER BY transaction_datetime
                      RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT account_number, tran_number, transaction_amount, n AS history_count, s::DOUBLE / n / 100 AS history_mean
FROM histories
WHERE n >= 5 AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s)
