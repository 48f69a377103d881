WITH report_cells AS (
    SELECT AccountNumber, TransactionNumber,
           [Name, AccountNumber::VARCHAR, TransactionNumber::VARCHAR, Merchant, TransactionAmount::VARCHAR] AS cells
    FROM {{amount_outliers}}
    UNION ALL
    SELECT NULL, NULL, ['Name', 'Account Number', 'Transaction Number', 'Merchant', 'Transaction Amount']
)
SELECT * FROM {{padded_report_lines}}
