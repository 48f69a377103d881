SELECT file_id, line_number, received_at, [trim(field, E' \r') FOR field IN string_split(line, ',')] AS f
FROM account_feed
WHERE line_number <> 1 AND trim(line, E' \r') <> ''
