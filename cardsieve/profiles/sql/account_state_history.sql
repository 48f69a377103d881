WITH versions AS (
    SELECT account_number, state, received_at AS valid_from
    FROM {{valid_account_lines}}
    QUALIFY row_number() OVER (PARTITION BY account_number, received_at ORDER BY file_id DESC, line_number DESC) = 1
    UNION ALL
    SELECT account_number, state, NULL FROM account_info
), starts AS (
    SELECT *
    FROM versions
    WINDOW timeline AS (PARTITION BY account_number ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
         OR strip_accents(upper(state)) IS DISTINCT FROM lag(strip_accents(upper(state))) OVER timeline
)
SELECT account_number, row_number() OVER timeline::INTEGER AS period_no, state, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY account_number ORDER BY valid_from NULLS FIRST)
