WITH frauds AS (
    SELECT *, min(transaction_datetime) FILTER (flagged) OVER (PARTITION BY account_number) AS first_alert_at
    FROM {{screened_transactions}}
    JOIN {{fraud_reports}} USING (account_number, tran_number)
    WHERE transaction_datetime IS NOT NULL
)
SELECT account_number, min(transaction_datetime) AS first_fraud_at, first_alert_at,
       min(reported_at) AS first_report_at, count(*) AS fraud_count,
       sum(transaction_amount)::DECIMAL(20, 2) AS fraud_total,
       sum(if(transaction_datetime > first_alert_at, transaction_amount, 0))::DECIMAL(20, 2) AS preventable_total
FROM frauds
GROUP BY account_number, first_alert_at
