SELECT file_id, line_number, field_count, trim(COLUMNS(* EXCLUDE (file_id, line_number, field_count)), E' \r')
FROM {{scan_delimited}}
