SELECT file_id, line_number, reason FROM {{checked_transaction_lines}}
