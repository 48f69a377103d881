SELECT file_id, line_number, field,
       CASE WHEN regexp_full_match(text, '\d{8} \d\d?:[0-5]\d:[0-5]\d') AND text[5:8] <> '0000'
            THEN try_strptime(text, '%m%d%Y %H:%M:%S') END AS transaction_datetime
FROM (
    SELECT file_id, line_number, transaction_datetime AS field, field[1:8] || ' ' || trim(field[10:18], E' \r') AS text
    FROM {{clean_fields}}
)
