SELECT account_number, tran_number, upper(alerts.home_state) AS home_state,
       upper(alerts.merchant_state) AS merchant_state,
       CASE WHEN home.state IS NULL THEN 'bad_home_state'
            WHEN place.state IS NULL THEN 'bad_merchant_state'
            WHEN list_contains(home.neighbors, place.state) THEN 'neighbor'
            ELSE 'distant' END AS grade,
       transaction_amount
FROM {{filter_state_differs}} alerts
LEFT JOIN state_codes home ON home.state = upper(alerts.home_state)
LEFT JOIN state_codes place ON place.state = upper(alerts.merchant_state)
