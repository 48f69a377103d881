SELECT * FROM card_transactions WHERE transaction_type = 'debit' AND transaction_datetime IS NOT NULL
