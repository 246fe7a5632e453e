SELECT DISTINCT
    complaint_id, customer_id, moment AS complaint_date, complaint_type,
    coalesce(lower(trim(resolved, ' ')) IN ('true', 't', 'yes', 'y', '1'), false) AS resolved,
    TIMESTAMP '2025-01-15 06:00:00' AS processed_at
FROM customer_complaints
LEFT JOIN parsed_times ON time_text = complaint_date
