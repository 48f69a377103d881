WITH counted AS (
    SELECT *, count(merchant_name) OVER (PARTITION BY merchant_number, upper(merchant_name)) AS name_uses,
           count(*) OVER (PARTITION BY merchant_number, upper(merchant_state)) AS state_uses,
           count(merchant_category) OVER (PARTITION BY merchant_number, merchant_category) AS category_uses
    FROM card_transactions
    WHERE merchant_number <> ''
)
SELECT merchant_number,
       first(upper(merchant_name) ORDER BY name_uses DESC, upper(merchant_name)) AS merchant_name,
       first(upper(merchant_state) ORDER BY state_uses DESC, upper(merchant_state)) AS merchant_state,
       first(merchant_category ORDER BY category_uses DESC, merchant_category) AS merchant_category,
       count(DISTINCT upper(merchant_name)) AS name_variants, count(*) AS transaction_count,
       count(DISTINCT account_number) AS account_count,
       min(transaction_datetime) AS first_seen, max(transaction_datetime) AS last_seen
FROM counted
GROUP BY merchant_number
