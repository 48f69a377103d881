SELECT * EXCLUDE (file_id, line_number, received_at), file_id AS source_file_id
FROM (SELECT * FROM {{valid_account_lines}} UNION ALL BY NAME SELECT * FROM account_info)
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY file_id DESC NULLS LAST, line_number DESC) = 1
