WITH merchants AS (
    SELECT merchant_number, count(*) AS transaction_count, count(*) FILTER (amount_alert) AS amount_alerts,
           count(*) FILTER (location_alert) AS location_alerts, count(*) FILTER (flagged) AS flagged_count,
           count(DISTINCT account_number) FILTER (flagged) AS flagged_accounts,
           flagged_count / transaction_count AS alert_rate
    FROM {{screened_transactions}}
    WHERE known AND merchant_number <> ''
    GROUP BY merchant_number
)
SELECT *, row_number() OVER (ORDER BY alert_rate DESC, flagged_count DESC, merchant_number) AS risk_rank FROM merchants
