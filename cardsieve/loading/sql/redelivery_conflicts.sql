WITH holders AS (
    SELECT *, 'table' AS held_in FROM card_transactions
    UNION ALL
    SELECT * EXCLUDE (file_id, line_number), 'feed' FROM {{added_transactions}}
)
SELECT file_id, line_number, account_number, tran_number, held_in,
       concat_ws(',',
           if(sent.transaction_datetime = held.transaction_datetime, NULL, 'transaction_datetime'),
           if(sent.transaction_amount = held.transaction_amount, NULL, 'transaction_amount'),
           if(sent.transaction_type = held.transaction_type, NULL, 'transaction_type'),
           if(sent.post_date = held.post_date, NULL, 'post_date'),
           if(sent.merchant_number = held.merchant_number, NULL, 'merchant_number'),
           if(sent.merchant_name = held.merchant_name, NULL, 'merchant_name'),
           if(sent.merchant_state = held.merchant_state, NULL, 'merchant_state'),
           if(sent.merchant_category = held.merchant_category, NULL, 'merchant_category')) AS changed_columns,
       held.transaction_amount AS held_amount, sent.transaction_amount AS line_amount
FROM {{checked_transaction_lines}} sent
JOIN holders held USING (account_number, tran_number)
WHERE reason IS NULL AND changed_columns <> ''
