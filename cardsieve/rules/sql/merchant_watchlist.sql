WITH breaches AS (
    SELECT merchant_number, date_trunc('month', post_date)::DATE AS post_month, count(*) AS debit_count,
           count(is_fraud) AS fraud_count, (sum(transaction_amount) FILTER (is_fraud))::DECIMAL(20, 2) AS fraud_total,
           fraud_count / debit_count AS fraud_rate
    FROM {{filter_debits}}
    LEFT JOIN {{fraud_keys}} USING (account_number, tran_number)
    WHERE merchant_number <> '' AND post_date IS NOT NULL
    GROUP BY merchant_number, post_month
    HAVING fraud_count >= 3 AND fraud_count * 50 >= debit_count
), runs AS (
    SELECT *, 12 * year(post_month) + month(post_month)
              - row_number() OVER (PARTITION BY merchant_number ORDER BY post_month) AS run
    FROM breaches
)
SELECT * EXCLUDE (run),
       row_number() OVER (PARTITION BY merchant_number, run ORDER BY post_month)::INTEGER AS months_in_a_row
FROM runs
