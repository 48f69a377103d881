WITH screened AS {{screened_transactions}}
SELECT 'amount' AS rule, * FROM screened WHERE amount_alert
UNION ALL
SELECT 'location', * FROM screened WHERE location_alert
