WITH appended AS MATERIALIZED {{append_new_transactions}}, merged AS MATERIALIZED {{latest_account_records}},
totals AS (
    WITH card_transactions AS (SELECT * FROM appended), account_info AS (SELECT * FROM merged)
    SELECT account_number, count(*) AS n, sum(transaction_amount) AS amount, count(*) FILTER (location_alert) AS alerts
    FROM {{screened_transactions}}
    GROUP BY account_number
)
SELECT account_number, (merged.account_number IS NOT NULL)::BIGINT AS holder_rows, name, state,
       coalesce(n, 0) AS transaction_count, coalesce(amount, 0)::DECIMAL(20, 2) AS total_amount,
       coalesce(alerts, 0) AS location_alerts
FROM totals FULL JOIN merged USING (account_number)
