WITH merged AS (
    SELECT * EXCLUDE (file_id, line_number, reason)
    FROM (SELECT * FROM {{checked_transaction_lines}} UNION ALL BY NAME SELECT * FROM card_transactions)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_number, tran_number
                               ORDER BY file_id DESC NULLS LAST, line_number DESC) = 1
)
SELECT merged.*, date_trunc('month', merged.post_date)::DATE AS post_month,
       CASE WHEN stored.account_number IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged' END AS action
FROM merged
LEFT JOIN card_transactions AS stored
  ON stored.account_number = merged.account_number AND stored.tran_number = merged.tran_number
