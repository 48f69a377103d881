SELECT rule, sha256('example-secret:' || account_number) AS account_token, tran_number,
       CASE WHEN regexp_full_match(ssn, '\D*(\d\D*){9}')
            THEN '***-**-' || right(regexp_replace(ssn, '\D', '', 'g'), 4) END AS ssn_masked,
       CASE WHEN contains(email_address, '@') THEN lower(string_split(email_address, '@')[-1]) END AS email_domain,
       post_date, transaction_amount, merchant_state
FROM {{alerts_by_rule}}
JOIN account_info USING (account_number)
