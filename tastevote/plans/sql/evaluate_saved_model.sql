WITH $split,
variants AS (SELECT 1::DOUBLE AS variant),
$scored,
judged AS (SELECT 0 AS part, * FROM scored ORDER BY md5('sample:42:' || user_id || ':' || movie_id) LIMIT 300),
$metrics
SELECT tp, fp, fn, tn, accuracy, "precision", recall, f1, auc FROM metrics
