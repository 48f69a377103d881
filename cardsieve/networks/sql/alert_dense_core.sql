WITH RECURSIVE edges AS (
    SELECT DISTINCT account_number, merchant_number, FALSE AS settled
    FROM {{screened_transactions}}
    WHERE flagged AND merchant_number <> ''
    UNION ALL
    SELECT account_number, merchant_number, min(degree) OVER () >= 3
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY account_number),
                        count(*) OVER (PARTITION BY merchant_number)) AS degree
        FROM edges
        WHERE NOT settled
    )
    QUALIFY degree >= 3
)
SELECT node_type, node_id, count(*) AS core_degree
FROM (
    SELECT unnest(['account', 'merchant']) AS node_type, unnest([account_number::VARCHAR, merchant_number]) AS node_id
    FROM edges
    WHERE settled
)
GROUP BY ALL
