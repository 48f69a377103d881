SELECT name AS Name, account_number AS AccountNumber, tran_number AS TransactionNumber,
       merchant_name AS Merchant, transaction_amount AS TransactionAmount
FROM {{screened_transactions}}
WHERE amount_alert
