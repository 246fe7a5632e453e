SELECT * REPLACE (complaint_date::DATE AS complaint_date) FROM silver_complaints
