WITH withdrawn AS MATERIALIZED (
    SELECT DISTINCT file_id FROM transaction_feed WHERE received_at::DATE IN ('2024-09-12', '2024-09-13')
), other_lines AS MATERIALIZED (
    SELECT * FROM transaction_feed ANTI JOIN withdrawn USING (file_id)
), earlier AS (
    SELECT account_number, tran_number, file_id IN (SELECT file_id FROM withdrawn) AS was_withdrawn
    FROM {{added_transactions}}
), later AS (
    WITH transaction_feed AS (SELECT * FROM other_lines)
    SELECT * FROM {{added_transactions}}
)
SELECT *, NULL::BIGINT AS file_id, NULL::BIGINT AS line_number, 'kept' AS action FROM card_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (was_withdrawn),
       CASE WHEN NOT was_withdrawn THEN 'kept' WHEN file_id IS NULL THEN 'removed' ELSE 'replaced' END AS action
FROM earlier LEFT JOIN later USING (account_number, tran_number)
