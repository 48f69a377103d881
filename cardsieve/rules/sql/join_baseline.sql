SELECT account_number, tran_number, transaction_type, transaction_amount, debit_count, debit_total, mean_amount,
       std_amount
FROM card_transactions
JOIN {{account_baseline}} USING (account_number)
