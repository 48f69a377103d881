SELECT date_trunc('month', transaction_datetime)::DATE AS fraud_month,
       (greatest(epoch_us(reported_at) - epoch_us(transaction_datetime), 0) // 604_800_000_000)::INTEGER
           AS weeks_to_report,
       count(*) AS fraud_count, sum(transaction_amount)::DECIMAL(20, 2) AS fraud_total,
       sum(count(*)) OVER (PARTITION BY fraud_month ORDER BY weeks_to_report)
           / sum(count(*)) OVER (PARTITION BY fraud_month) AS known_share
FROM card_transactions
JOIN {{fraud_reports}} USING (account_number, tran_number)
WHERE transaction_datetime IS NOT NULL
GROUP BY fraud_month, weeks_to_report
