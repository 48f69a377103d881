WITH victims AS (
    SELECT account_number, min(transaction_datetime) AS first_fraud_at
    FROM card_transactions
    JOIN {{fraud_keys}} USING (account_number, tran_number)
    GROUP BY account_number
), purchases AS (
    SELECT *, transaction_datetime >= first_fraud_at - INTERVAL 30 DAY
              AND transaction_datetime < first_fraud_at AS exposed
    FROM {{timed_debits}} LEFT JOIN victims USING (account_number)
    WHERE merchant_number <> ''
), merchants AS (
    SELECT merchant_number, count(DISTINCT account_number) FILTER (exposed) AS k, count(DISTINCT account_number) AS n,
           k / n AS victim_share, min(transaction_datetime) FILTER (exposed) AS open_from,
           max(transaction_datetime) FILTER (exposed) AS open_until
    FROM purchases
    GROUP BY merchant_number
), suspects AS (
    SELECT *
    FROM (SELECT *, sum(k) OVER () / sum(n) OVER () AS base, count(*) OVER () AS tests FROM merchants)
    WHERE k >= 3 AND victim_share > base
      AND tests * pow(pow(base / victim_share, k / n) * pow((1 - base) / (1 - victim_share), 1 - k / n), n) <= 0.05
)
SELECT account_number, count(DISTINCT merchant_number) AS suspect_merchants, max(victim_share) AS highest_victim_share,
       max(transaction_datetime) AS last_exposed_at
FROM purchases
JOIN suspects USING (merchant_number)
WHERE first_fraud_at IS NULL AND transaction_datetime BETWEEN open_from AND open_until
GROUP BY account_number
