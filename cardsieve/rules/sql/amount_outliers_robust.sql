WITH centred AS (
    SELECT *, median(debit::DOUBLE) OVER (PARTITION BY account_number) AS middle FROM {{transactions_in_cents}}
), spread AS (
    SELECT *, median(abs(debit::DOUBLE - middle)) OVER (PARTITION BY account_number) AS deviation FROM centred
)
SELECT account_number, tran_number, transaction_amount, middle / 100 AS median_amount,
       deviation / 100 AS median_deviation
FROM spread
WHERE abs(x::DOUBLE - middle) > 5 * deviation
