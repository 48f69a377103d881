WITH days AS (
    SELECT account_number, merchant_number, transaction_datetime::DATE AS purchase_date, count(*) AS debit_count,
           max(transaction_amount) AS largest_amount, sum(transaction_amount)::DECIMAL(20, 2) AS total_amount,
           n * max(x) - s AS largest_excess, n * sum(x) - s AS total_excess, 4 * (n * q - s * s) AS spread
    FROM {{transactions_with_sums}}
    WHERE transaction_type = 'debit' AND transaction_datetime IS NOT NULL AND merchant_number <> ''
    GROUP BY account_number, merchant_number, purchase_date, n, s, q
)
SELECT account_number, merchant_number, purchase_date, debit_count, largest_amount, total_amount
FROM days
WHERE largest_excess * abs(largest_excess) <= spread AND total_excess * abs(total_excess) > spread
