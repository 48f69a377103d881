SELECT * FROM account_info
UNION ALL
SELECT * FROM {{ingest_accounts}} ANTI JOIN account_info USING (account_number)
