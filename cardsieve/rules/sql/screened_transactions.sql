SELECT t.*, name, state AS home_state, a.account_number IS NOT NULL AS known,
       coalesce(known AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s), FALSE) AS amount_alert,
       coalesce(strip_accents(upper(merchant_state)) <> strip_accents(upper(state)), FALSE) AS location_alert,
       amount_alert OR location_alert AS flagged
FROM {{transactions_with_sums}} t
LEFT JOIN account_info a ON a.account_number = t.account_number
