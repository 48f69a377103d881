SELECT * EXCLUDE (reason) FROM {{checked_account_lines}} WHERE reason IS NULL
