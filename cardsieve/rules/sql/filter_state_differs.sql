SELECT * FROM {{join_accounts}} WHERE strip_accents(upper(merchant_state)) <> strip_accents(upper(home_state))
