SELECT merchant_number, count(*) AS transaction_count, count(*) FILTER (location_alert) AS alert_count,
       count(DISTINCT strip_accents(upper(home_state))) FILTER (location_alert) AS home_states
FROM {{screened_transactions}}
WHERE known AND merchant_number <> ''
GROUP BY merchant_number
HAVING 2 * alert_count > transaction_count AND home_states >= 5
