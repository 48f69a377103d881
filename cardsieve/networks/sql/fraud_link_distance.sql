WITH RECURSIVE links AS {{linked_accounts}},
reached(account_number, hops, nearest_source) USING KEY (account_number) AS (
    SELECT account_number, 0, account_number
    FROM account_info
    WHERE account_number IN (SELECT account_number FROM disputes WHERE outcome = 'fraud')
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_source)
    FROM reached
    JOIN links ON origin = account_number
    WHERE target NOT IN (SELECT account_number FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached
