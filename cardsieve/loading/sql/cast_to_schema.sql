SELECT file_id, line_number,
       try_cast(regexp_extract(account_number, '^[+-]?\d+$') AS BIGINT) AS account_number,
       merchant_number,
       try_cast(regexp_extract(merchant_category, '^[+-]?\d+$') AS INTEGER) AS merchant_category,
       try_cast(regexp_extract(tran_number, '^[+-]?\d+$') AS BIGINT) AS tran_number
FROM {{clean_fields}}
