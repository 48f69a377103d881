SELECT account_number, tran_number, name, transaction_datetime, transaction_amount, merchant_name, merchant_state,
       amount_alert, location_alert,
       CASE WHEN amount_alert AND n * q > s * s THEN (n * x - s)::DOUBLE / sqrt((n * q - s * s)::DOUBLE) END
           AS deviations
FROM {{screened_transactions}}
WHERE flagged
