SELECT
    date_trunc('month', complaint_date)::DATE AS month_start, lower(trim(complaint_type, ' ')) AS complaint_type,
    count(*) AS complaint_count, count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (resolved) AS resolved_count, resolved_count / complaint_count AS resolved_share,
    avg(DATE '2025-01-15' - complaint_date) FILTER (NOT resolved) AS avg_open_age_days
FROM stg_customer_complaints
GROUP BY 1, 2
