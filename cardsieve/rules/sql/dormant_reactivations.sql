WITH wakings AS (
    SELECT account_number, tran_number, transaction_datetime AS woke_at,
           (epoch_us(transaction_datetime) - lag(epoch_us(transaction_datetime)) OVER timeline) // 86400_000_000 AS days
    FROM card_transactions
    WHERE transaction_datetime IS NOT NULL
    WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_datetime, tran_number)
    QUALIFY days >= 90
)
SELECT w.account_number, w.tran_number, woke_at, w.days::INTEGER AS silent_days,
       count(d.tran_number) AS first_day_count,
       coalesce(sum(transaction_amount), 0)::DECIMAL(20, 2) AS first_day_total
FROM wakings w
LEFT JOIN {{timed_debits}} d
  ON d.account_number = w.account_number
 AND transaction_datetime >= woke_at AND transaction_datetime < woke_at + INTERVAL 1 DAY
GROUP BY ALL
