WITH $valid_events,
days AS (
    SELECT make_timestamp(rated_at * 1000000)::DATE AS rating_day,
           movie_id,
           count(*) AS n_ratings,
           sum(liked)::BIGINT AS n_liked
    FROM valid_events
    WHERE arrived_at <= make_timestamp(rated_at * 1000000) + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT rating_day, row_number() OVER (PARTITION BY rating_day ORDER BY n_ratings DESC, movie_id)::INT AS rank, movie_id,
       coalesce(title, 'Movie ' || movie_id) AS title, n_ratings, n_liked
FROM days LEFT JOIN movies USING (movie_id)
QUALIFY rank <= 5
