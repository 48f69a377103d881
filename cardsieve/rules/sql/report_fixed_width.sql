WITH report_cells AS (
    SELECT AccountNumber, TransactionNumber,
           [Name, AccountNumber::VARCHAR, TransactionNumber::VARCHAR, ExpectedState, ActualState] AS cells
    FROM {{location_mismatches}}
    UNION ALL
    SELECT NULL, NULL,
           ['Name', 'Account Number', 'Transaction Number', 'Expected Transaction Location',
            'Actual Transaction Location']
)
SELECT * FROM {{padded_report_lines}}
