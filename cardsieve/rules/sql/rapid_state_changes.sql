WITH moves AS (
    SELECT account_number, tran_number, lag(tran_number) OVER timeline AS previous_tran_number,
           lag(state) OVER timeline AS from_state, state AS to_state, lag(neighbors) OVER timeline AS nearby,
           epoch_us(transaction_datetime) - lag(epoch_us(transaction_datetime)) OVER timeline AS gap
    FROM {{timed_debits}}
    JOIN state_codes ON state = upper(merchant_state)
    WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_datetime, tran_number)
)
SELECT account_number, tran_number, previous_tran_number, from_state, to_state, gap // 1_000_000 AS gap_seconds
FROM moves
WHERE gap <= 3600_000_000 AND from_state <> to_state AND NOT coalesce(list_contains(nearby, to_state), FALSE)
