SELECT * FROM {{latest_account_records}}
