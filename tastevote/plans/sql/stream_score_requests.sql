WITH $split,
variants AS (SELECT 0.1::DOUBLE AS variant)
SELECT * FROM (
    WITH test AS (SELECT 0 AS run, * FROM score_requests),
    $scored
    SELECT request_id, probability, prediction FROM scored
)
