WITH appended AS MATERIALIZED {{append_new_transactions}}, merged AS MATERIALIZED {{latest_account_records}},
earlier AS {{alerts_by_rule}}, later AS (
    WITH card_transactions AS (SELECT * FROM appended), account_info AS (SELECT * FROM merged)
    SELECT * FROM {{alerts_by_rule}}
)
SELECT rule, account_number, tran_number,
       CASE WHEN earlier.flagged IS NULL THEN 'raised' WHEN later.flagged IS NULL THEN 'cleared' ELSE 'kept' END
           AS status,
       coalesce(later.transaction_amount, earlier.transaction_amount) AS transaction_amount
FROM earlier
FULL JOIN later USING (rule, account_number, tran_number)
