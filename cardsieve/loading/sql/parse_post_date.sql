SELECT file_id, line_number, field,
       CASE WHEN regexp_full_match(text, '\d{8}') AND text[5:8] <> '0000'
            THEN try_strptime(text, '%m%d%Y')::DATE END AS post_date
FROM (
    SELECT file_id, line_number, post_date AS field, if(length(field) = 7, '0' || field, field[1:8]) AS text
    FROM {{clean_fields}}
)
