WITH $training_lists,
histories AS MATERIALIZED (
    SELECT user_id, lists.movie_id, train.movie_id AS history_movie_id, liked AS history_liked
    FROM lists JOIN train USING (user_id)
),
reasons AS (
    SELECT *, round(ln((n_high + 0.1::DOUBLE) / (n_low + 0.1::DOUBLE)), 9) AS weight
    FROM histories JOIN votes USING (movie_id, history_movie_id, history_liked)
    WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY weight DESC, history_movie_id) = 1
)
SELECT user_id, rank, lists.movie_id, history_movie_id, coalesce(title, 'Movie ' || history_movie_id) AS history_title,
       history_liked, weight
FROM lists LEFT JOIN reasons USING (user_id, movie_id) LEFT JOIN movies ON movies.movie_id = history_movie_id
