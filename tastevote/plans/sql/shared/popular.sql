-- Needs train.
popular AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank, movie_id, count(*) AS n_ratings
    FROM train
    GROUP BY movie_id
)
