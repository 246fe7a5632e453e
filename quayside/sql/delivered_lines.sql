-- Each order line with the default run that sees it.
SELECT *, CASE
    WHEN file_date <= DATE '2023-07-01' THEN TIMESTAMP '2023-07-01 06:00:00'
    WHEN file_date <= DATE '2024-01-01' THEN TIMESTAMP '2024-01-01 06:00:00'
    WHEN file_date <= DATE '2024-07-01' THEN TIMESTAMP '2024-07-01 06:00:00'
    ELSE TIMESTAMP '2025-01-15 06:00:00'
END AS run_at
FROM dated_lines
WHERE file_date <= DATE '2025-01-15'
