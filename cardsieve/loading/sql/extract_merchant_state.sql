SELECT file_id, line_number, descriptor AS field,
       nullif(regexp_extract(regexp_replace(descriptor, 'US$', ''), '(?s)..$'), '') AS merchant_state
FROM {{clean_fields}}
