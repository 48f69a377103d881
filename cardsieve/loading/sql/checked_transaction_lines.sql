SELECT account_number, transaction_datetime, transaction_amount, transaction_type, post_date, merchant_number,
       merchant_name, merchant_state, merchant_category, tran_number, file_id, line_number,
       CASE WHEN field_count <> 8 THEN 'field_count'
            WHEN account_number IS NULL THEN 'account_number'
            WHEN transaction_datetime IS NULL THEN 'transaction_datetime'
            WHEN transaction_amount IS NULL THEN 'transaction_amount'
            WHEN post_date IS NULL THEN 'post_date'
            WHEN length(merchant_number) > 255 THEN 'merchant_number'
            WHEN merchant_state IS NULL OR length(merchant_name) > 255 THEN 'descriptor'
            WHEN merchant_category IS NULL THEN 'merchant_category'
            WHEN tran_number IS NULL THEN 'tran_number' END AS reason
FROM (SELECT file_id, line_number, field_count FROM {{scan_delimited}})
JOIN {{cast_to_schema}} USING (file_id, line_number)
JOIN {{parse_transaction_time}} USING (file_id, line_number)
JOIN {{parse_signed_amount}} USING (file_id, line_number)
JOIN {{parse_post_date}} USING (file_id, line_number)
JOIN {{extract_merchant_name}} USING (file_id, line_number)
JOIN {{extract_merchant_state}} USING (file_id, line_number)
