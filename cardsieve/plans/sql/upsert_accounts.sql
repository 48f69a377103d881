SELECT merged.*,
       CASE WHEN stored.account_number IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT * EXCLUDE (source_file_id) FROM {{latest_account_records}}) merged
LEFT JOIN account_info AS stored ON stored.account_number = merged.account_number
