SELECT account_number, count(tran_number) AS transaction_count,
       coalesce(sum(transaction_amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(20, 2) AS debit_total,
       count(*) FILTER (amount_alert) AS amount_alerts, count(*) FILTER (location_alert) AS location_alerts,
       coalesce(sum(transaction_amount) FILTER (flagged), 0)::DECIMAL(20, 2) AS flagged_total,
       max(transaction_datetime) FILTER (flagged) AS last_alert_at, count(is_fraud) AS fraud_count
FROM account_info
LEFT JOIN {{screened_transactions}} USING (account_number)
LEFT JOIN {{fraud_keys}} USING (account_number, tran_number)
GROUP BY account_number
