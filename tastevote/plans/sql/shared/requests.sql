$kept,
train AS (SELECT 0 AS run, * FROM kept),
test AS (SELECT 0 AS run, * FROM score_requests)
