WITH RECURSIVE links AS {{linked_accounts}}, paths AS (
    SELECT * FROM links
    UNION
    SELECT paths.origin, links.target FROM paths JOIN links ON links.origin = paths.target
), alerts AS (
    SELECT account_number AS target, count(*) AS alert_count FROM {{screened_transactions}} WHERE flagged GROUP BY ALL
)
SELECT origin AS account_number, min(target) AS ring_id, count(*) AS ring_size,
       coalesce(sum(alert_count), 0)::BIGINT AS ring_flagged
FROM paths
LEFT JOIN alerts USING (target)
GROUP BY origin
