SELECT file_id, line_number, coalesce(checked.reason, 'duplicate_key') AS reason, account_number
FROM {{checked_account_lines}} checked
QUALIFY checked.reason IS NOT NULL
     OR row_number() OVER (PARTITION BY account_number, checked.reason ORDER BY file_id, line_number) > 1
