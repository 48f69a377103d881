WITH population AS (
    SELECT account_number, tran_number,
           CASE WHEN amount_alert AND location_alert THEN 'both' WHEN amount_alert THEN 'amount'
                WHEN location_alert THEN 'location' ELSE 'none' END AS outcome,
           date_trunc('month', post_date)::DATE AS post_month
    FROM {{screened_transactions}}
)
SELECT *, count(*) OVER (PARTITION BY outcome, post_month) AS stratum_size,
       stratum_size / least(stratum_size, 50) AS weight
FROM population
QUALIFY row_number() OVER (PARTITION BY outcome, post_month ORDER BY sha256(account_number || ':' || tran_number)) <= 50
