SELECT CASE WHEN len(f) = 12 THEN try_cast(regexp_extract(f[12], '^[+-]?\d+$') AS BIGINT) END AS account_number,
       f[2] || ' ' || f[1] AS name, f[3] AS street_address, f[4] AS unit, f[5] AS city, f[6] AS state, f[7] AS zip,
       f[8] AS dob, f[9] AS ssn, f[10] AS email_address, f[11] AS mobile_number, file_id, line_number, received_at,
       CASE WHEN len(f) <> 12 THEN 'field_count'
            WHEN length(name) > 255 OR list_max([length(field) FOR field IN f[3:11]]) > 255 THEN 'too_long'
            WHEN account_number IS NULL THEN 'account_number' END AS reason
FROM {{account_fields}}
