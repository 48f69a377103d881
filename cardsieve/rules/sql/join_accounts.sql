SELECT t.*, name, state AS home_state FROM card_transactions t JOIN account_info USING (account_number)
