WITH debits AS (
    SELECT *, count(*) OVER peers AS n, sum(x) OVER peers AS s, sum(x * x) OVER peers AS q,
           count(*) OVER (PARTITION BY account_number) AS own_count
    FROM {{transactions_in_cents}}
    WHERE transaction_type = 'debit'
    WINDOW peers AS (PARTITION BY merchant_category)
)
SELECT account_number, tran_number, merchant_category, transaction_amount, n AS peer_count,
       s::DOUBLE / n / 100 AS peer_mean
FROM debits
WHERE own_count <= 5 AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s)
