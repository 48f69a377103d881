WITH charges AS (
    SELECT *, lag(tran_number) OVER alike AS previous_tran_number,
           epoch_us(transaction_datetime) - lag(epoch_us(transaction_datetime)) OVER alike AS gap
    FROM {{timed_debits}}
    WHERE merchant_number <> ''
    WINDOW alike AS (PARTITION BY account_number, merchant_number, transaction_amount
                     ORDER BY transaction_datetime, tran_number)
)
SELECT account_number, tran_number, previous_tran_number, merchant_number, transaction_amount,
       gap // 1_000_000 AS gap_seconds
FROM charges
WHERE gap <= 120_000_000
