WITH card_transactions AS {{ingest_transactions}}, account_info AS {{ingest_accounts}}
SELECT 'amount' AS report, * FROM {{sql_report}}
UNION ALL
SELECT 'location', * FROM {{report_fixed_width}}
