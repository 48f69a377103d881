WITH dates AS (
    SELECT account_number, merchant_number, transaction_amount, transaction_datetime::DATE AS day,
           count(*) FILTER (flagged) AS flagged_count
    FROM {{screened_transactions}}
    WHERE transaction_type = 'debit' AND transaction_datetime IS NOT NULL AND merchant_number <> ''
    GROUP BY ALL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY account_number, merchant_number, transaction_amount ORDER BY day) AS gap
    FROM dates
)
SELECT account_number, merchant_number, transaction_amount, count(*) AS date_count, min(day) AS first_date,
       max(day) AS last_date, sum(flagged_count)::BIGINT AS flagged_count
FROM gaps
GROUP BY ALL
HAVING count(*) >= 3 AND min(gap) >= 27 AND max(gap) <= 33
