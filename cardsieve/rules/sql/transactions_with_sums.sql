SELECT *, count(debit) OVER account AS n, sum(debit) OVER account AS s, sum(debit * debit) OVER account AS q
FROM {{transactions_in_cents}}
WINDOW account AS (PARTITION BY account_number)
