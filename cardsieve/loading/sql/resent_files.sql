WITH valid AS (
    SELECT file_id, min(file_id) OVER (PARTITION BY account_number, tran_number) AS first_file_id,
           count(*) OVER (PARTITION BY file_id) AS valid_lines
    FROM {{checked_transaction_lines}}
    WHERE reason IS NULL
)
SELECT file_id, first_file_id, count(*) AS resent_lines, valid_lines, count(*) / valid_lines AS resent_share
FROM valid
WHERE first_file_id < file_id
GROUP BY file_id, first_file_id, valid_lines
