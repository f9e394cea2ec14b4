WITH $split,
$served,
sampled AS (SELECT user_id FROM test GROUP BY user_id ORDER BY md5('42:' || user_id) LIMIT 5),
judged AS (SELECT 0 AS part, * FROM scored SEMI JOIN sampled USING (user_id)),
$metrics
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test, metrics.n_test AS n_evaluated,
       accuracy, "precision", recall, f1
FROM metrics
