WITH $split,
$popular,
variants AS (SELECT unnest([5, 10, 20]) AS variant),
$evidence,
sums AS (
    SELECT run, user_id, e.movie_id, variant,
           count(*) AS n,
           sum(ln((n_high + 0.1::DOUBLE) / (n_low + 0.1::DOUBLE))) AS z
    FROM evidence e JOIN popular ON popular.movie_id = history_movie_id JOIN variants ON rank <= variant
    WHERE n_high + n_low > 0
    GROUP BY ALL
),
$verdicts,
judged AS (SELECT variant AS part, * FROM scored),
$metrics
SELECT part AS survey_length, n_test, n_no_evidence, accuracy, "precision", recall, f1 FROM metrics
