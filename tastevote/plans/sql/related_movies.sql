WITH $requests,
$votes,
related AS (
    SELECT history_movie_id AS movie_id, votes.movie_id AS related_movie_id, n_high, n_low,
           round((n_high + 0.1::DOUBLE) / (n_high + n_low + 0.2::DOUBLE), 9) AS probability
    FROM votes
    WHERE history_liked = 1 AND history_movie_id != votes.movie_id AND probability >= 0.53
)
SELECT r.movie_id, row_number() OVER (PARTITION BY r.movie_id ORDER BY probability DESC, related_movie_id)::INT AS rank,
       related_movie_id, coalesce(title, 'Movie ' || related_movie_id) AS title, n_high, n_low, probability
FROM related r LEFT JOIN movies ON movies.movie_id = related_movie_id
QUALIFY rank <= 10
