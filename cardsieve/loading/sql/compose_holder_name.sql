SELECT file_id, line_number, f[1] AS last_name, f[2] AS first_name, f[2] || ' ' || f[1] AS name
FROM {{account_fields}}
