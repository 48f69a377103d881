WITH outside AS (
    SELECT *, 4 * (n * q - s * s) AS spread, round(sqrt(spread::DOUBLE))::HUGEINT AS near_root,
           near_root - (near_root * near_root > spread)::INTEGER AS root
    FROM {{transactions_with_sums}}
    WHERE (n * x - s) * (n * x - s) > spread
)
SELECT account_number, tran_number, transaction_amount,
       (ceil((s - root) / n)::BIGINT * 0.01)::DECIMAL(20, 2) AS lowest_usual,
       (floor((s + root) / n)::BIGINT * 0.01)::DECIMAL(20, 2) AS highest_usual
FROM outside
