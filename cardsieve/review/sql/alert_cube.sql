SELECT grouping(post_month, home_state, merchant_category)::INTEGER AS rolled_up, post_month, home_state,
       merchant_category,
       count(*) AS transaction_count, count(*) FILTER (amount_alert) AS amount_alerts,
       count(*) FILTER (location_alert) AS location_alerts,
       coalesce(sum(transaction_amount) FILTER (flagged), 0)::DECIMAL(20, 2) AS flagged_total,
       count(DISTINCT account_number) FILTER (flagged) AS flagged_accounts
FROM (
    SELECT * REPLACE (upper(home_state) AS home_state), date_trunc('month', post_date)::DATE AS post_month
    FROM {{screened_transactions}}
    WHERE known
)
GROUP BY CUBE (post_month, home_state, merchant_category)
HAVING count(*) > 0
