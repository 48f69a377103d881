SELECT account_number, count(*) AS debit_count, count(file_id) AS added_count,
       sum(transaction_amount)::DECIMAL(20, 2) AS debit_total, sum(x)::DOUBLE / count(*) / 100 AS mean_amount,
       sqrt((count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE) / count(*) / 100 AS std_amount
FROM {{all_transactions_in_load_order}}
WHERE transaction_type = 'debit'
GROUP BY account_number
