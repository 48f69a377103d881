SELECT file_id, line_number, len(f)::INTEGER AS field_count,
       f[1] AS account_number, f[2] AS transaction_datetime, f[3] AS transaction_amount, f[4] AS post_date,
       f[5] AS merchant_number, f[6] AS descriptor, f[7] AS merchant_category, f[8] AS tran_number
FROM (SELECT *, string_split(line, ',') AS f FROM transaction_feed)
WHERE line_number <> 1 AND trim(line, E' \r') <> ''
