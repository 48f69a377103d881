WITH raw AS (
    SELECT account_number, nullif(trim(COLUMNS(['state', 'zip', 'dob', 'email_address', 'mobile_number']), ' '), '')
    FROM account_info
)
SELECT account_number, codes.state AS state_code,
       CASE WHEN regexp_full_match(zip, '\d{4}') THEN '0' || zip
            WHEN regexp_full_match(zip, '\d{5}(-\d{4})?') THEN zip[1:5] END AS zip5,
       CASE WHEN regexp_full_match(dob, '\d\d?/\d\d?/\d{4}') AND dob NOT LIKE '%0000'
            THEN try_strptime(dob, '%m/%d/%Y')::DATE END AS birth_date,
       CASE WHEN regexp_full_match(email_address, '[^@ ]+@[^@ ]+') THEN lower(email_address) END AS email,
       CASE WHEN regexp_full_match(mobile_number, '\D*(\d\D*){10}')
            THEN regexp_replace(mobile_number, '\D', '', 'g') END AS mobile,
       (list_count([raw.state, zip, dob, email_address, mobile_number])
        - list_count([state_code, zip5, birth_date::VARCHAR, email, mobile]))::INTEGER AS bad_fields
FROM raw
LEFT JOIN state_codes codes ON codes.state = upper(raw.state)
