WITH merged AS MATERIALIZED {{upsert_transaction_corrections}}, earlier AS {{alerts_by_rule}}, later AS (
    WITH card_transactions AS (SELECT * EXCLUDE (post_month, action) FROM merged)
    SELECT * FROM {{alerts_by_rule}}
), alerts AS (
    SELECT account_number, rule, earlier.flagged AS held, later.flagged AS holds
    FROM earlier FULL JOIN later USING (rule, account_number, tran_number)
), accounts AS (
    SELECT account_number, count(*) FILTER (action = 'updated') AS corrected_count, count(debit) AS debit_count,
           coalesce(sum(debit), 0)::DECIMAL(20, 2) AS debit_total,
           sqrt(debit_count * sum(cents * cents) - sum(cents) * sum(cents)) / debit_count / 100 AS std_amount
    FROM (
        SELECT *, if(transaction_type = 'debit', transaction_amount, NULL) AS debit, (debit * 100)::HUGEINT AS cents
        FROM merged
    )
    GROUP BY account_number
)
SELECT accounts.*, count(holds) FILTER (rule = 'amount') AS amount_alerts,
       count(holds) FILTER (rule = 'location') AS location_alerts, count(holds) FILTER (held IS NULL) AS raised_count,
       count(held) FILTER (holds IS NULL) AS cleared_count
FROM accounts LEFT JOIN alerts USING (account_number)
GROUP BY ALL
