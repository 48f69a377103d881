SELECT name AS Name, account_number AS AccountNumber, tran_number AS TransactionNumber,
       home_state AS ExpectedState, merchant_state AS ActualState
FROM {{filter_state_differs}}
