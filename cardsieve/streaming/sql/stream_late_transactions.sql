WITH judged AS (
    SELECT *, coalesce(transaction_datetime < max(transaction_datetime) OVER earlier_files - INTERVAL 7 DAY, FALSE)
               AS late
    FROM {{dedupe_primary_key}}
    WINDOW earlier_files AS (ORDER BY file_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT transaction_datetime::DATE AS transaction_date,
       count(*) FILTER (NOT late) AS on_time_count,
       sum(if(late, 0, transaction_amount))::DECIMAL(20, 2) AS on_time_total,
       count(*) FILTER (late) AS late_count, sum(if(late, transaction_amount, 0))::DECIMAL(20, 2) AS late_total
FROM judged
GROUP BY transaction_date
