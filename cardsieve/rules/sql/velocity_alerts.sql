SELECT account_number, tran_number, transaction_datetime, count(*) OVER last_hour AS hour_count,
       sum(transaction_amount) OVER last_hour::DECIMAL(20, 2) AS hour_total
FROM {{timed_debits}}
WINDOW last_hour AS (PARTITION BY account_number ORDER BY epoch_us(transaction_datetime)
                     RANGE BETWEEN 3599_999_999 PRECEDING AND CURRENT ROW)
QUALIFY hour_count >= 5
