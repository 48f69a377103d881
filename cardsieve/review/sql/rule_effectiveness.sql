WITH verdicts AS (
    SELECT *, unnest(['amount', 'location', 'either', 'both']) AS rule,
           unnest([amount_alert, location_alert, flagged, amount_alert AND location_alert]) AS fired
    FROM {{screened_transactions}}
    LEFT JOIN {{fraud_keys}} USING (account_number, tran_number)
)
SELECT date_trunc('month', post_date)::DATE AS post_month, rule, count(*) FILTER (fired) AS alert_count,
       count(is_fraud) AS fraud_count, count(is_fraud) FILTER (fired) AS caught_count,
       coalesce(sum(transaction_amount) FILTER (fired AND is_fraud), 0)::DECIMAL(20, 2) AS caught_total,
       caught_count / nullif(alert_count, 0) AS alert_precision, caught_count / nullif(fraud_count, 0) AS fraud_recall
FROM verdicts
GROUP BY post_month, rule
