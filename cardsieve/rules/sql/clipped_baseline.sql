WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, account_number, x FROM {{transactions_in_cents}} WHERE transaction_type = 'debit'
    UNION ALL
    SELECT pass + 1, account_number, x
    FROM (
        SELECT *, count(*) OVER account AS n, sum(x) OVER account AS s, sum(x * x) OVER account AS q
        FROM remaining
        WINDOW account AS (PARTITION BY account_number)
    )
    WHERE pass < 5 AND (n * x - s) * (n * x - s) <= 4 * (n * q - s * s)
), passes AS (
    SELECT account_number, pass, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM remaining GROUP BY ALL
)
SELECT account_number, min(n) AS kept_count, max(n) - min(n) AS removed_count,
       (count(DISTINCT n) - 1)::INTEGER AS rounds,
       max_by(s::DOUBLE / n / 100, pass) AS mean_amount,
       max_by(sqrt((n * q - s * s)::DOUBLE) / n / 100, pass) AS std_amount
FROM passes
GROUP BY account_number
