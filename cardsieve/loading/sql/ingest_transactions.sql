SELECT * EXCLUDE (file_id, line_number) FROM {{dedupe_primary_key}}
