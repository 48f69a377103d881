-- Each line is rewritten in the regular format. A private-use character stands for the commas in its descriptor.
WITH held AS MATERIALIZED (
    SELECT account_number, tran_number, TRUE AS is_held FROM {{append_new_transactions}}
), refused AS (
    SELECT file_id, line_number, line, string_split(line, ',') AS parts,
           trim(array_to_string(parts[6:-3], chr(57344)), E' \r\n') AS descriptor
    FROM {{transaction_rejects}}
    WHERE reason <> 'duplicate_key'
), rewritten AS MATERIALIZED (
    SELECT file_id, line_number, if(len(parts) < 8, line, concat_ws(',',
        parts[1],
        regexp_replace(trim(parts[2], E' \r\n'), '^(\d{4})-(\d\d)-(\d\d)( \d\d:\d\d:\d\d)$', '\2\3\1\4'),
        regexp_replace(trim(parts[3], E' \r\n'), '^\$([^ \r\n])', '\1'),
        parts[4],
        parts[5],
        if(len(parts) > 8, regexp_replace(descriptor, '(?s)^"(.*)"$', '\1'), descriptor),
        parts[-2],
        parts[-1])) AS line
    FROM refused
), checked AS (
    WITH transaction_feed AS (SELECT * FROM rewritten)
    SELECT * REPLACE (replace(merchant_name, chr(57344), ',') AS merchant_name,
                      replace(merchant_state, chr(57344), ',') AS merchant_state)
    FROM {{checked_transaction_lines}}
)
SELECT file_id, line_number,
       if(is_held OR row_number() OVER claims > 1, 'known_key', 'recovered') AS outcome,
       * EXCLUDE (file_id, line_number, reason, is_held)
FROM checked LEFT JOIN held USING (account_number, tran_number)
WHERE reason IS NULL
WINDOW claims AS (PARTITION BY account_number, tran_number ORDER BY file_id, line_number)
UNION ALL BY NAME
SELECT file_id, line_number, 'invalid' AS outcome FROM checked WHERE reason IS NOT NULL
