WITH $others,
evidence AS (
    SELECT user_id, movie_id, history_movie_id, weight,
           sum(other_weight * other_liked) AS high, sum(other_weight * (1 - other_liked)) AS low
    FROM others
    WHERE agrees
    GROUP BY ALL
),
sums AS (
    SELECT user_id, movie_id, count(*) AS n, sum(weight * ln((high + 0.1) / (low + 0.1))) AS z
    FROM evidence
    GROUP BY ALL
)
SELECT request_id, coalesce(n, 0) AS n_evidence, round(coalesce(z, 0), 9) + 0 AS log_odds,
       round(1 / (1 + exp(-log_odds)), 9) AS probability, (n_evidence > 0 AND log_odds >= 0)::INT AS prediction
FROM score_requests LEFT JOIN sums USING (user_id, movie_id)
