WITH recent AS (
    SELECT *
    FROM {{join_accounts}}
    QUALIFY transaction_datetime > max(transaction_datetime) OVER (PARTITION BY account_number) - INTERVAL 60 DAY
), places AS (
    SELECT account_number, home_state, upper(merchant_state) AS likely_state,
           sum(count(*)) OVER (PARTITION BY account_number)::BIGINT AS recent_count, count(*) AS likely_count
    FROM recent
    GROUP BY account_number, home_state, likely_state
)
SELECT *
FROM places
WHERE recent_count >= 10 AND likely_count > 0.75 * recent_count AND likely_state IN (SELECT state FROM state_codes)
  AND strip_accents(likely_state) <> strip_accents(upper(home_state))
