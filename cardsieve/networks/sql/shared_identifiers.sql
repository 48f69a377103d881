WITH held AS (
    SELECT account_number, unnest(['ssn', 'mobile', 'email', 'address']) AS kind,
           unnest([
               [regexp_replace(ssn, '\D', '', 'g')],
               [regexp_replace(mobile_number, '\D', '', 'g')],
               [trim(lower(email_address), ' ')],
               [replace(lower(coalesce(part, '')), ' ', '') FOR part IN [street_address, unit, zip]]
           ]) AS parts
    FROM account_info
)
SELECT account_number, kind, min(account_number) OVER holders AS group_id, count(*) OVER holders AS group_size
FROM held
WHERE parts[1] <> ''
WINDOW holders AS (PARTITION BY kind, parts)
QUALIFY group_size > 1
