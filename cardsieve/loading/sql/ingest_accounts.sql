SELECT * EXCLUDE (file_id, line_number, received_at)
FROM {{valid_account_lines}}
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY file_id, line_number) = 1
