SELECT account_number, tran_number, merchant_number, transaction_amount,
       sum(if(transaction_type = 'debit', transaction_amount, 0)) OVER so_far::DECIMAL(20, 2) AS spent_total,
       sum(if(transaction_type = 'deposit', transaction_amount, 0)) OVER so_far::DECIMAL(20, 2) AS refunded_total,
       count(*) FILTER (transaction_type = 'deposit') OVER shop > count(*) FILTER (transaction_type = 'debit') OVER shop
       AND count(DISTINCT date_trunc('month', transaction_datetime)) FILTER (transaction_type = 'deposit')
           OVER shop >= 3 AS regular_payer
FROM card_transactions
WHERE transaction_datetime IS NOT NULL AND merchant_number <> ''
WINDOW so_far AS (PARTITION BY account_number, merchant_number ORDER BY transaction_datetime, tran_number),
       shop AS (PARTITION BY merchant_number)
QUALIFY transaction_type = 'deposit' AND refunded_total > spent_total
