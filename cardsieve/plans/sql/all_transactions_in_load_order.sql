SELECT *, (transaction_amount * 100)::HUGEINT AS x, CASE WHEN transaction_type = 'debit' THEN x END AS debit
FROM (SELECT * FROM {{added_transactions}} UNION ALL BY NAME SELECT * FROM card_transactions)
