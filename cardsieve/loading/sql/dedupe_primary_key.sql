SELECT * EXCLUDE (reason)
FROM {{checked_transaction_lines}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY account_number, tran_number ORDER BY file_id, line_number) = 1
