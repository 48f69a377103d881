WITH screened AS (
    SELECT * FROM {{screened_transactions}} LEFT JOIN {{fraud_keys}} USING (account_number, tran_number) WHERE known
)
SELECT (tenths * 0.1)::DECIMAL(2, 1) AS factor, count(*) FILTER (n * x > s) AS high_alerts,
       count(*) FILTER (n * x < s) AS low_alerts, count(DISTINCT account_number) AS account_count,
       count(is_fraud) AS fraud_alerts
FROM (SELECT unnest([10, 15, 20, 25, 30, 40]) AS tenths)
LEFT JOIN screened ON 100 * (n * x - s) * (n * x - s) > tenths * tenths * (n * q - s * s)
GROUP BY tenths
