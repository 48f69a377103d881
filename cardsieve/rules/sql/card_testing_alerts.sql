WITH debits AS {{timed_debits}}
SELECT account_number, large.tran_number, large.transaction_amount, count(*) AS probe_count,
       min(probe.transaction_datetime) AS first_probe_at
FROM debits large
JOIN debits probe USING (account_number)
WHERE large.transaction_amount >= 100 AND probe.transaction_amount BETWEEN 0 AND 2
  AND probe.transaction_datetime >= large.transaction_datetime - INTERVAL 1 HOUR
  AND probe.transaction_datetime < large.transaction_datetime
GROUP BY ALL
HAVING count(*) >= 3
