WITH $temporal_sides,
train AS (SELECT 0 AS run, * FROM sides WHERE NOT is_test),
test AS (SELECT 0 AS run, * FROM sides WHERE is_test),
$served,
judged AS (SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS part, * FROM scored),
$metrics
SELECT part AS rating_month, n_test, n_no_evidence, accuracy, "precision", recall, f1 FROM metrics
