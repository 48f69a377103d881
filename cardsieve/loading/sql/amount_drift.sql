WITH debits AS (
    SELECT merchant_category, transaction_amount AS amount, FALSE AS is_new
    FROM card_transactions WHERE transaction_type = 'debit'
    UNION ALL
    SELECT merchant_category, transaction_amount, TRUE FROM {{added_transactions}} WHERE transaction_type = 'debit'
), bands AS (
    SELECT merchant_category, band, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
           (count(*) FILTER (NOT is_new AND own_band = band) + 1) / (old_count + 7) AS p,
           (count(*) FILTER (is_new AND own_band = band) + 1) / (new_count + 7) AS q
    FROM (
        SELECT *, len([cut FOR cut IN [10, 25, 50, 100, 250, 1000] IF amount >= cut]) AS own_band,
               unnest(range(7)) AS band
        FROM debits
    )
    GROUP BY merchant_category, band
)
SELECT merchant_category, old_count, new_count, sum((q - p) * ln(q / p)) AS stability_index
FROM bands
WHERE merchant_category IS NOT NULL AND old_count > 0 AND new_count > 0
GROUP BY ALL
