-- Needs dataset.
sides AS MATERIALIZED (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || user_id || ':' || movie_id))
               <= (count(*) OVER () + 4) // 5 AS is_test
    FROM dataset
),
train AS (SELECT 0 AS run, * FROM sides WHERE NOT is_test),
test AS (SELECT 0 AS run, * FROM sides WHERE is_test)
