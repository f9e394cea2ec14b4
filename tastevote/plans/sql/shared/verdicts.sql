-- Needs test, the variants to score, and their sums per test pair.
scored AS MATERIALIZED (
    SELECT test.*, variant, coalesce(n, 0) AS n_evidence, round(coalesce(z, 0), 9) + 0 AS log_odds,
           round(1 / (1 + exp(-log_odds)), 9) AS probability, (n_evidence > 0 AND log_odds >= 0)::INT AS prediction
    FROM test JOIN variants ON true LEFT JOIN sums USING (run, user_id, movie_id, variant)
)
