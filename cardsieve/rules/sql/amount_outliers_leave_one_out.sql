SELECT account_number, tran_number, transaction_amount, n AS other_count, s::DOUBLE / n / 100 AS other_mean
FROM (SELECT * REPLACE (n - 1 AS n, s - x AS s, q - x * x AS q) FROM {{transactions_with_sums}})
WHERE transaction_type = 'debit' AND n >= 2 AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s)
