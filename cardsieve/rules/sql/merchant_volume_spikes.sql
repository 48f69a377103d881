WITH dates AS (
    SELECT merchant_number, transaction_datetime::DATE AS spike_date, count(*) AS x, sum(transaction_amount) AS total
    FROM {{timed_debits}}
    WHERE merchant_number <> ''
    GROUP BY ALL
), histories AS (
    SELECT today.*, coalesce(sum(past.x) FILTER (today.spike_date - past.spike_date <= 28), 0) AS s,
           coalesce(sum(past.x * past.x) FILTER (today.spike_date - past.spike_date <= 28), 0) AS q
    FROM dates today
    JOIN dates past ON past.merchant_number = today.merchant_number AND past.spike_date < today.spike_date
    GROUP BY ALL
    HAVING max(today.spike_date - past.spike_date) >= 28
)
SELECT merchant_number, spike_date, x AS debit_count, total::DECIMAL(20, 2) AS debit_total, s::BIGINT AS history_count
FROM histories
WHERE x >= 10 AND 28 * x > s AND (28 * x - s) * (28 * x - s) > 4 * (28 * q - s * s)
