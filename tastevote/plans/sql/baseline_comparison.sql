WITH $split,
$served,
judged AS (
    SELECT unnest(['bayes', 'always_like', 'movie_majority', 'user_majority']) AS part,
           unnest([
               prediction, 1, coalesce(movie_share >= 0.5, false)::INT, coalesce(user_share >= 0.5, false)::INT
           ]) AS prediction,
           liked, log_odds, n_evidence
    FROM scored
    LEFT JOIN (SELECT movie_id, avg(liked) AS movie_share FROM train GROUP BY ALL) USING (movie_id)
    LEFT JOIN (SELECT user_id, avg(liked) AS user_share FROM train GROUP BY ALL) USING (user_id)
),
$metrics
SELECT part AS model, n_test, accuracy, "precision", recall, f1 FROM metrics
