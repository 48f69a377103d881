WITH versions AS (
    SELECT account_number, [email_address, mobile_number] AS contact, file_id, line_number, received_at
    FROM {{valid_account_lines}}
    UNION ALL
    SELECT account_number, [coalesce(email_address, ''), coalesce(mobile_number, '')], NULL, NULL, NULL
    FROM account_info
), changes AS (
    SELECT account_number, received_at
    FROM versions
    QUALIFY contact <> lag(contact) OVER (PARTITION BY account_number ORDER BY file_id NULLS FIRST, line_number)
)
SELECT account_number, tran_number, transaction_datetime, transaction_amount, max(received_at) AS changed_at
FROM (SELECT *, (transaction_amount * 100)::HUGEINT AS x FROM {{ingest_transactions}})
JOIN (SELECT DISTINCT account_number, n, s, q FROM {{transactions_with_sums}}) USING (account_number)
JOIN changes USING (account_number)
WHERE transaction_type = 'debit' AND transaction_datetime BETWEEN received_at AND received_at + INTERVAL 7 DAY
  AND n * x > s AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s)
GROUP BY ALL
