SELECT * FROM {{dedupe_primary_key}} ANTI JOIN card_transactions USING (account_number, tran_number)
