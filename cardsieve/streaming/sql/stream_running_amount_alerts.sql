WITH histories AS (
    SELECT *, count(debit) OVER earlier AS n, sum(debit) OVER earlier AS s, sum(debit * debit) OVER earlier AS q
    FROM {{all_transactions_in_load_order}}
    WINDOW earlier AS (PARTITION BY account_number ORDER BY file_id NULLS FIRST, line_number
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT account_number, tran_number, transaction_amount, n AS history_count, s::DOUBLE / n / 100 AS history_mean
FROM histories
WHERE file_id IS NOT NULL AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s)
