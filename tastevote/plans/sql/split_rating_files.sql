WITH numbered AS (
    SELECT line_id, line, ((row_number() OVER (ORDER BY line_id) - 1) * 5 // count(*) OVER () + 1)::INT AS fold,
           (row_number() OVER (PARTITION BY regexp_extract(line, '[^[:space:]]+') ORDER BY line_id) - 1) // 10 AS tens
    FROM rating_lines
)
SELECT line_id, line, fold,
       CASE WHEN tens = 0 AND row_number() OVER same_holdout <= 100000 THEN 'test' ELSE 'base' END AS ua,
       CASE WHEN tens = 1 AND row_number() OVER same_holdout <= 100000 THEN 'test' ELSE 'base' END AS ub
FROM numbered
WINDOW same_holdout AS (PARTITION BY tens ORDER BY line_id)
