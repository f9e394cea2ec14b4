-- Needs judged: rows with a part, liked, prediction, log_odds and n_evidence.
outcomes AS (
    SELECT part, count(*) AS n_test, count(*) FILTER (n_evidence = 0) AS n_no_evidence,
           count(*) FILTER (liked = 1 AND prediction = 1) AS tp, count(*) FILTER (liked = 0 AND prediction = 1) AS fp,
           count(*) FILTER (liked = 1 AND prediction = 0) AS fn, count(*) FILTER (liked = 0 AND prediction = 0) AS tn,
           sum(mid_rank) FILTER (liked = 1) AS liked_ranks
    FROM (
        SELECT *,
               rank() OVER (PARTITION BY part ORDER BY log_odds)
                   + (count(*) OVER (PARTITION BY part, log_odds) - 1) / 2 AS mid_rank
        FROM judged
    )
    GROUP BY part
),
metrics AS (
    SELECT *, (tp + tn) / n_test AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (liked_ranks - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
    FROM outcomes
)
