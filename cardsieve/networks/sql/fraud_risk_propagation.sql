WITH RECURSIVE payments AS (
    SELECT DISTINCT ['account', account_number::VARCHAR] AS origin, ['merchant', merchant_number] AS target
    FROM card_transactions
    WHERE merchant_number <> ''
), edges AS (
    SELECT origin, target FROM payments UNION ALL SELECT target, origin FROM payments
), marked AS (
    SELECT origin AS node, count(*) AS degree,
           (origin IN (SELECT ['account', account_number::VARCHAR] FROM disputes WHERE outcome = 'fraud'))::INTEGER
               AS seed
    FROM edges
    GROUP BY origin
), nodes AS (
    SELECT node, degree, seed / greatest(sum(seed) OVER (), 1) AS start FROM marked
), walk AS (
    SELECT 0 AS step, node, degree, start AS risk FROM nodes
    UNION ALL
    SELECT step + 1, nodes.node, nodes.degree, 0.15 * start + 0.85 * sum(risk / walk.degree)
    FROM walk
    JOIN edges ON origin = walk.node
    JOIN nodes ON nodes.node = target
    WHERE step < 20
    GROUP BY step, nodes.node, nodes.degree, start
)
SELECT node[1] AS node_type, node[2] AS node_id, degree, risk FROM walk WHERE step = 20
