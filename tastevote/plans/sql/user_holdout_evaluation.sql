WITH $kept,
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS ordinal,
           count(*) OVER (PARTITION BY user_id) AS n_rated
    FROM kept
),
sides AS MATERIALIZED (
    SELECT *, n_rated >= 20 AND ordinal BETWEEN start AND start + 9 AS is_test
    FROM numbered JOIN (VALUES ('ua', 1), ('ub', 11)) holdouts (run, start) ON true
),
train AS (FROM sides WHERE NOT is_test),
test AS (FROM sides WHERE is_test),
$served,
judged AS (SELECT run AS part, * FROM scored),
$metrics
SELECT part AS holdout, n_test, accuracy, "precision", recall, f1, auc FROM metrics
