WITH $requests,
$evidence,
weighed AS (
    SELECT *, round(ln((n_high + 0.1::DOUBLE) / (n_low + 0.1::DOUBLE)), 9) AS weight
    FROM evidence
    WHERE n_high + n_low > 0
)
SELECT user_id, w.movie_id,
       row_number() OVER (
           PARTITION BY user_id, w.movie_id ORDER BY abs(weight) DESC, history_movie_id
       )::INT AS rank,
       history_movie_id,
       coalesce(title, 'Movie ' || history_movie_id) AS history_title,
       history_liked, n_high, n_low, weight
FROM weighed w LEFT JOIN movies ON movies.movie_id = history_movie_id
QUALIFY rank <= 3
