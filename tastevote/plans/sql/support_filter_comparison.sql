WITH $listed,
datasets AS (
    SELECT *
    FROM (SELECT unnest([1, 20]) AS run, * FROM listed)
    QUALIFY count(*) OVER (PARTITION BY run, user_id) >= run AND count(*) OVER (PARTITION BY run, movie_id) >= run
),
sides AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY md5('42:' || user_id || ':' || movie_id))
              <= (count(*) OVER (PARTITION BY run) + 4) // 5 AS is_test
    FROM datasets
),
train AS (FROM sides WHERE NOT is_test),
test AS (FROM sides WHERE is_test),
$served,
judged AS (SELECT run AS part, * FROM scored),
$metrics
SELECT part AS min_support,
       (SELECT count(*) FROM train WHERE run = part) AS n_train,
       n_test, accuracy, "precision", recall, f1, auc
FROM metrics
