SELECT account_number, tran_number, transaction_datetime, strip_accents(upper(merchant_state)) AS merchant_state,
       transaction_amount, lag(transaction_datetime) OVER visits AS last_visit_at
FROM {{screened_transactions}}
WHERE location_alert AND transaction_datetime IS NOT NULL
WINDOW visits AS (PARTITION BY account_number, strip_accents(upper(merchant_state))
                  ORDER BY transaction_datetime, tran_number)
QUALIFY last_visit_at IS NULL OR transaction_datetime > last_visit_at + INTERVAL 90 DAY
