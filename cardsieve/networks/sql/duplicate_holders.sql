WITH people AS (
    SELECT account_number, dob, array_to_string(words, ' ') AS given,
           array_to_string(list_reverse(words), ' ') AS turned
    FROM (SELECT *, [word FOR word IN string_split(lower(name), ' ') IF word <> ''] AS words FROM account_info)
    WHERE dob <> '' AND len(words) > 0
), pairs AS (
    -- levenshtein counts bytes, so the characters of each pair are first mapped to single bytes.
    SELECT a.account_number AS account_a, b.account_number AS account_b, a.given AS name_a, b.given, b.turned,
           array_to_string(list_distinct(regexp_extract_all(a.given || b.given, '(?s).')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM people a
    JOIN people b ON a.dob = b.dob AND a.account_number < b.account_number
), distances AS (
    SELECT account_a, account_b,
           levenshtein(translate(name_a, alphabet, bytes), translate(given, alphabet, bytes)) AS as_given,
           levenshtein(translate(name_a, alphabet, bytes), translate(turned, alphabet, bytes)) AS when_turned
    FROM pairs
)
SELECT account_a, account_b, least(as_given, when_turned)::INTEGER AS name_distance, when_turned < as_given AS swapped
FROM distances
WHERE name_distance <= 1
