-- Reads `with_sums`, whose n, s and q describe the debits against which each transaction is tested.
SELECT *
FROM (
    SELECT *, unnest(['amount', 'location']) AS rule,
           unnest([(n * x - s) * (n * x - s) > 4 * (n * q - s * s),
                   strip_accents(upper(merchant_state)) <> strip_accents(upper(state))]) AS fired
    FROM with_sums
    JOIN account_info USING (account_number)
)
WHERE fired AND file_id IS NOT NULL
