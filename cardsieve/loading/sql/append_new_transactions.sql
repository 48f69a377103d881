SELECT * FROM card_transactions
UNION ALL
SELECT * EXCLUDE (file_id, line_number) FROM {{added_transactions}}
