-- Workbook lines present in more than one row.
SELECT source_file, sheet_row, count(*) AS copies
FROM absence_events
WHERE source_file IS NOT NULL AND sheet_row IS NOT NULL
GROUP BY source_file, sheet_row
HAVING count(*) > 1
