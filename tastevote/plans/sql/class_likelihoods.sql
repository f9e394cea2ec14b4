WITH $requests,
$evidence,
sums AS (
    SELECT user_id, movie_id,
           sum(ln((n_high + 1) / (n_high + n_low + 2))) AS high,
           sum(ln((n_low + 1) / (n_high + n_low + 2))) AS low,
           round(high - low, 9) AS z
    FROM evidence
    WHERE n_high + n_low > 0
    GROUP BY user_id, movie_id
)
SELECT request_id, coalesce(high, 0) AS log_high, coalesce(low, 0) AS log_low,
       round(1 / (1 + exp(-coalesce(z, 0))), 9) AS probability, coalesce(z >= 0, false)::INT AS prediction
FROM test LEFT JOIN sums USING (user_id, movie_id)
