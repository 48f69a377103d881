WITH with_sums AS (
    SELECT *, count(debit) OVER so_far AS n, sum(debit) OVER so_far AS s, sum(debit * debit) OVER so_far AS q
    FROM {{all_transactions_in_load_order}}
    WINDOW so_far AS (PARTITION BY account_number ORDER BY file_id NULLS FIRST)
)
SELECT rule, account_number, tran_number, file_id, transaction_amount, merchant_state
FROM {{alerts_on_added_transactions}}
