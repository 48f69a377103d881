WITH victims AS (
    SELECT account_number, min(transaction_datetime) AS first_fraud
    FROM card_transactions
    JOIN {{fraud_keys}} USING (account_number, tran_number)
    GROUP BY account_number
)
SELECT merchant_number,
       count(DISTINCT account_number) FILTER (
           transaction_datetime >= first_fraud - INTERVAL 30 DAY
           AND transaction_datetime < first_fraud) AS victim_count,
       count(DISTINCT account_number) AS customer_count, victim_count / customer_count AS victim_share
FROM {{timed_debits}}
LEFT JOIN victims USING (account_number)
WHERE merchant_number <> ''
GROUP BY merchant_number
HAVING victim_count >= 3
