WITH $kept,
$genres
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY like_rate DESC, n_ratings DESC, genre)::INT AS rank
FROM (
    SELECT user_id, genre, count(*) AS n_ratings, sum(liked)::BIGINT AS n_liked,
           round((n_liked + 0.1::DOUBLE) / (n_ratings + 0.2::DOUBLE), 9) AS like_rate
    FROM kept JOIN genres USING (movie_id)
    GROUP BY user_id, genre
)
