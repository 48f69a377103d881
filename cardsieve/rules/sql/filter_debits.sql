SELECT * FROM card_transactions WHERE transaction_type = 'debit'
