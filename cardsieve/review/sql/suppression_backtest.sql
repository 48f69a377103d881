WITH alerts AS (
    SELECT is_fraud, t.transaction_amount, grade LIKE 'bad%' AS data_error, grade = 'neighbor' AS neighbor,
           coalesce(strip_accents(upper(t.merchant_state)) = likely_state, FALSE) AS moved,
           t.transaction_datetime IS NOT NULL AND first_use.transaction_datetime IS NULL AS familiar_state,
           remote.alert_count IS NOT NULL AS remote_merchant,
           data_error OR neighbor OR moved OR familiar_state OR remote_merchant AS "any", TRUE AS all_alerts
    FROM {{screened_transactions}} t
    JOIN {{location_mismatch_grades}} USING (account_number, tran_number)
    LEFT JOIN {{new_state_alerts}} first_use USING (account_number, tran_number)
    LEFT JOIN {{fraud_keys}} USING (account_number, tran_number)
    LEFT JOIN {{stale_home_states}} USING (account_number)
    LEFT JOIN {{remote_merchants}} remote USING (merchant_number)
)
SELECT ground, count(*) AS alert_count, count(is_fraud) AS fraud_count,
       sum(if(is_fraud, transaction_amount, 0))::DECIMAL(20, 2) AS fraud_total, fraud_count / alert_count AS fraud_rate
FROM alerts
UNPIVOT (applies FOR ground IN (data_error, neighbor, moved, familiar_state, remote_merchant, "any", all_alerts))
WHERE applies
GROUP BY ground
