WITH lines AS (
    SELECT 'transactions' AS feed, 8 AS expected, * FROM transaction_feed
    UNION ALL
    SELECT 'accounts', 12, * FROM account_feed
), fields AS (
    SELECT feed, unnest(range(expected))::INTEGER AS field_position, unnest(f) AS raw
    FROM (SELECT *, string_split(rtrim(line, E'\r'), ',') AS f FROM lines)
    WHERE line_number <> 1 AND len(f) = expected
)
SELECT feed, field_position, count(*) AS value_count, count(*) FILTER (cleaned = '') AS blank_count,
       count(*) FILTER (cleaned <> raw) AS padded_count, count(DISTINCT nullif(cleaned, '')) AS distinct_count,
       max(length(cleaned))::INTEGER AS max_length
FROM (SELECT *, trim(raw, E' \r') AS cleaned FROM fields)
GROUP BY feed, field_position
