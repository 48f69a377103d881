SELECT account_number, tran_number, transaction_datetime, state AS expected_state, merchant_state AS actual_state
FROM {{ingest_transactions}}
JOIN {{account_state_history}} USING (account_number)
WHERE coalesce(valid_from <= transaction_datetime, TRUE) AND coalesce(transaction_datetime < valid_to, TRUE)
  AND strip_accents(upper(merchant_state)) <> strip_accents(upper(state))
