SELECT * FROM account_info
