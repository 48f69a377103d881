WITH scored AS (
    SELECT *, count(*) OVER account AS n, sum(transaction_amount) OVER account AS total,
           rank() OVER (account ORDER BY transaction_amount) - rank() OVER (account ORDER BY transaction_amount DESC)
               AS score
    FROM {{timed_debits}}
    WINDOW account AS (PARTITION BY account_number)
), splits AS (
    SELECT *, sum(score) OVER so_far AS drift, count(*) OVER so_far AS count_before,
           sum(transaction_amount) OVER so_far AS total_before
    FROM scored
    WINDOW so_far AS (PARTITION BY account_number ORDER BY transaction_datetime, tran_number)
)
SELECT account_number, transaction_datetime AS changed_after, count_before, n - count_before AS count_after,
       total_before / count_before AS mean_before, (total - total_before) / count_after AS mean_after,
       2 * exp(-6 * drift * drift / (n * n * (n + 1))) AS p_value
FROM splits
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY abs(drift) DESC, count_before DESC) = 1
    AND p_value <= 0.01
