WITH RECURSIVE described AS (
    SELECT list_sort(list_distinct([
               'category=' || merchant_category, 'state=' || upper(merchant_state),
               if(transaction_amount <= 2, 'tiny', NULL), if(transaction_amount >= 100, 'large', NULL),
               if(hour(transaction_datetime) < 6, 'night', NULL),
               if(amount_alert, 'amount_alert', NULL), if(location_alert, 'location_alert', NULL)
           ])) AS own, is_fraud
    FROM {{screened_transactions}}
    LEFT JOIN {{fraud_keys}} USING (account_number, tran_number)
), subsets AS (
    SELECT []::VARCHAR[] AS chosen, own AS undecided, is_fraud FROM described
    UNION ALL
    SELECT unnest([chosen, list_append(chosen, undecided[1])]), undecided[2:], is_fraud
    FROM subsets
    WHERE len(undecided) > 0
), counted AS (
    SELECT chosen, count(*) AS transaction_count, count(is_fraud) AS fraud_count,
           (SELECT count(*) FROM described) AS all_rows, (SELECT count(is_fraud) FROM described) AS all_frauds
    FROM subsets
    WHERE len(undecided) = 0 AND len(chosen) > 0
    GROUP BY chosen
)
SELECT array_to_string(chosen, '&') AS traits, transaction_count, fraud_count,
       fraud_count * all_rows / (transaction_count * all_frauds) AS lift
FROM counted
WHERE fraud_count >= 5 AND 100 * fraud_count >= all_frauds
  AND fraud_count * all_rows >= 3 * transaction_count * all_frauds
