SELECT DISTINCT account_number, tran_number, TRUE AS is_fraud FROM disputes WHERE outcome = 'fraud'
