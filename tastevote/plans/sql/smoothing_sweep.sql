WITH $split,
variants AS (SELECT unnest([0.01, 0.1, 0.5, 1, 5])::DOUBLE AS variant),
$scored,
judged AS (SELECT variant AS part, * FROM scored),
$metrics
SELECT part AS alpha, n_test, accuracy, "precision", recall, f1, auc FROM metrics
