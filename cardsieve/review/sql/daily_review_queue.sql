SELECT post_date,
       row_number() OVER (PARTITION BY post_date
                          ORDER BY rule_count DESC, transaction_amount DESC, account_number, tran_number)::INTEGER
           AS queue_rank,
       account_number, tran_number, name, rule_count, transaction_amount
FROM (SELECT *, amount_alert::INTEGER + location_alert::INTEGER AS rule_count FROM {{screened_transactions}})
WHERE flagged
QUALIFY queue_rank <= 20
