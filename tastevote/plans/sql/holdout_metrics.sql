WITH $split,
$served,
judged AS (SELECT 0 AS part, * FROM scored),
$metrics
SELECT n_test, n_no_evidence, accuracy, "precision", recall, f1, auc FROM metrics
