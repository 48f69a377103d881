WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, transaction_datetime) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           upper(merchant_state) AS merchant_state, location_alert, transaction_amount
    FROM {{screened_transactions}}
    WHERE known AND transaction_datetime IS NOT NULL
)
SELECT window_start, merchant_state, count(*) AS transaction_count, count(*) FILTER (location_alert) AS alert_count,
       (sum(transaction_amount) FILTER (location_alert))::DECIMAL(20, 2) AS alert_total
FROM windowed
GROUP BY window_start, merchant_state
HAVING alert_count > 0
