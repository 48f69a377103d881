SELECT file_id, line_number, field,
       CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)[+-]?')
            THEN try_cast(rtrim(field, '+-') AS DECIMAL(10, 2)) END AS transaction_amount,
       CASE WHEN field LIKE '%+' THEN 'deposit' ELSE 'debit' END AS transaction_type
FROM (SELECT file_id, line_number, transaction_amount AS field FROM {{clean_fields}})
