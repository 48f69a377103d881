SELECT * FROM {{ingest_transactions}}
