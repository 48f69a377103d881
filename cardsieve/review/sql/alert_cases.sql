WITH alerts AS (
    SELECT *, coalesce(transaction_datetime > lag(transaction_datetime) OVER timeline + INTERVAL 72 HOUR, TRUE) AS opens
    FROM {{screened_transactions}}
    WHERE flagged
    WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_datetime NULLS LAST)
), numbered AS (
    SELECT *, if(transaction_datetime IS NULL, 0, count(*) FILTER (opens) OVER timeline)::INTEGER AS case_no
    FROM alerts
    WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_datetime NULLS LAST)
)
SELECT account_number, case_no, min(transaction_datetime) AS opened_at, max(transaction_datetime) AS last_alert_at,
       count(*) AS transaction_count, sum(transaction_amount)::DECIMAL(20, 2) AS total_amount,
       count(*) FILTER (amount_alert) AS amount_alerts, count(*) FILTER (location_alert) AS location_alerts
FROM numbered
GROUP BY account_number, case_no
