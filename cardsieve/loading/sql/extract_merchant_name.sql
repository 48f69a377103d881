SELECT file_id, line_number, descriptor AS field, string_split(descriptor, ' ')[1] AS merchant_name
FROM {{clean_fields}}
