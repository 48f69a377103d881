SELECT received_at::DATE - to_days(days_back::INTEGER) AS window_start, coalesce(reason, 'valid') AS verdict,
       count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS line_share
FROM {{checked_transaction_lines}}
JOIN (SELECT *, unnest(range(7)) AS days_back FROM transaction_feed) USING (file_id, line_number)
GROUP BY window_start, verdict
