SELECT file_id, line_number, coalesce(checked.reason, 'duplicate_key') AS reason, line
FROM {{checked_transaction_lines}} checked
JOIN transaction_feed USING (file_id, line_number)
QUALIFY checked.reason IS NOT NULL
     OR row_number() OVER (PARTITION BY account_number, tran_number, checked.reason ORDER BY file_id, line_number) > 1
