-- The last valid answer of the rate service on each day.
WITH answers AS (
    SELECT fetch_id, run_date, CASE WHEN json_valid(response) THEN response::JSON END AS answer FROM rate_documents
)
SELECT run_date, answer ->> 'base' AS base, answer ->> 'date' AS date_text, answer -> 'rates' AS rates
FROM answers
WHERE json_type(answer, '$.base') = 'VARCHAR'
    AND json_type(answer, '$.date') = 'VARCHAR'
    AND json_type(answer, '$.rates') = 'OBJECT'
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date)
