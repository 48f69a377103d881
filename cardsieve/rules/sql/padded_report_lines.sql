-- Reads `report_cells`, whose title row has a null key.
SELECT row_number() OVER (ORDER BY AccountNumber NULLS FIRST, TransactionNumber) AS line_no,
       array_to_string([cell || repeat(' ', greatest(30 - length(cell), 0) + 1)
                        FOR cell IN [coalesce(raw, 'NULL') FOR raw IN cells]], '') AS line
FROM report_cells
