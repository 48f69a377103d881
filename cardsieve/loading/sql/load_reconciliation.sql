WITH lines AS (
    SELECT 'transactions' AS feed, file_id, line_number, transaction_feed.line, reason, transaction_amount AS amount
    FROM transaction_feed
    LEFT JOIN {{transaction_rejects}} USING (file_id, line_number)
    LEFT JOIN {{dedupe_primary_key}} USING (file_id, line_number)
    UNION ALL
    SELECT 'accounts', file_id, line_number, line, reason, NULL
    FROM account_feed
    LEFT JOIN {{account_rejects}} USING (file_id, line_number)
)
SELECT feed, file_id, count(*) AS total_lines,
       count(*) FILTER (line_number = 1 OR trim(line, E' \r') = '') AS skipped_lines,
       count(*) FILTER (reason <> 'duplicate_key') AS invalid_lines,
       count(*) FILTER (reason = 'duplicate_key') AS duplicate_lines,
       total_lines - skipped_lines - invalid_lines - duplicate_lines AS loaded_lines,
       CASE WHEN feed = 'transactions' THEN coalesce(sum(amount), 0) END::DECIMAL(20, 2) AS loaded_amount
FROM lines
GROUP BY feed, file_id
