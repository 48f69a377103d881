SELECT account_number, lower + 1 AS first_missing, tran_number - 1 AS last_missing,
       tran_number - lower - 1 AS missing_count
FROM (SELECT *, lag(tran_number) OVER (PARTITION BY account_number ORDER BY tran_number) AS lower
      FROM card_transactions)
WHERE tran_number - lower > 1
