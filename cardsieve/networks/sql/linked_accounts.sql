WITH shared AS {{shared_identifiers}}
SELECT DISTINCT a.account_number AS origin, b.account_number AS target
FROM shared a
JOIN shared b USING (kind, group_id)
