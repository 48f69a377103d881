SELECT DISTINCT dispute_id, d.account_number, d.tran_number, outcome, t.tran_number IS NOT NULL AS matched,
       transaction_amount, (epoch_us(reported_at) - epoch_us(transaction_datetime)) // 1_000_000 AS delay_seconds
FROM disputes d
LEFT JOIN card_transactions t
  ON t.account_number = d.account_number AND t.tran_number = d.tran_number
 AND reported_at BETWEEN transaction_datetime AND transaction_datetime + INTERVAL 60 DAY
