WITH with_sums AS (
    SELECT *, (transaction_amount * 100)::HUGEINT AS x
    FROM {{added_transactions}}
    LEFT JOIN (SELECT DISTINCT account_number, n, s, q FROM {{transactions_with_sums}}) USING (account_number)
)
SELECT rule, account_number, tran_number, name, merchant_name, merchant_state, transaction_amount
FROM {{alerts_on_added_transactions}}
