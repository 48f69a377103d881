WITH homes AS (
    SELECT account_number, upper(merchant_state) AS likely_state, count(*) AS uses,
           sum(count(*)) OVER (PARTITION BY account_number) AS all_uses
    FROM card_transactions
    WHERE account_number NOT IN (SELECT account_number FROM account_info WHERE state IS NOT NULL)
    GROUP BY account_number, likely_state
)
SELECT account_number, tran_number, merchant_state, transaction_amount, likely_state
FROM card_transactions
JOIN homes USING (account_number)
WHERE all_uses >= 5 AND 2 * uses > all_uses AND likely_state IN (SELECT state FROM state_codes)
  AND strip_accents(upper(merchant_state)) <> strip_accents(likely_state)
