SELECT name AS Name, account_number AS AccountNumber, tran_number AS TransactionNumber,
       merchant_state AS Merchant, transaction_amount AS TransactionAmount
FROM {{filter_state_differs}}
