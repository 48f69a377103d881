SELECT account_number, tran_number, min(reported_at) AS reported_at FROM disputes WHERE outcome = 'fraud' GROUP BY ALL
