WITH $dataset,
train AS (SELECT 0 AS run, * FROM dataset),
test AS (FROM train),
variants AS (SELECT unnest(['left_out', 'seen']) AS variant),
$evidence,
sums AS (
    SELECT run, user_id, movie_id, variant, count(*) AS n, sum(ln((n_high + 0.1::DOUBLE) / (n_low + 0.1::DOUBLE))) AS z
    FROM evidence JOIN variants ON variant = 'seen' OR history_movie_id != movie_id
    WHERE n_high + n_low > 0
    GROUP BY ALL
),
$verdicts,
judged AS (SELECT variant AS part, * FROM scored),
$metrics
SELECT part AS mode, n_test AS n_rows, accuracy, "precision", recall, f1, auc FROM metrics
