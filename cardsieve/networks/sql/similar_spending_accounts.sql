WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY account_number) AS size
    FROM (SELECT DISTINCT account_number, merchant_number FROM {{filter_debits}} WHERE merchant_number <> '')
    QUALIFY size >= 5
)
SELECT a.account_number AS account_a, b.account_number AS account_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM visits a
JOIN visits b ON a.merchant_number = b.merchant_number AND a.account_number < b.account_number
GROUP BY account_a, account_b, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
