-- Needs train. Rows with a different `run` belong to different models.
votes AS MATERIALIZED (
    SELECT run, j.movie_id AS history_movie_id, j.liked AS history_liked, m.movie_id,
           sum(m.liked)::BIGINT AS n_high, sum(1 - m.liked)::BIGINT AS n_low
    FROM train j JOIN train m USING (run, user_id)
    GROUP BY ALL
)
