WITH counts AS MATERIALIZED (
    SELECT movie_id, word, count(*) AS n
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(synopsis), '\p{L}+')) AS word FROM movie_content)
    GROUP BY ALL
),
weights AS MATERIALIZED (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS norm
    FROM (
        SELECT *,
               n * ln((SELECT count(DISTINCT movie_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
        FROM counts
    )
    WHERE weight > 0
),
angles AS (
    SELECT a.movie_id,
           b.movie_id AS similar_movie_id,
           round(sum(a.weight * b.weight / (a.norm * b.norm)), 9) AS similarity
    FROM weights a JOIN weights b ON a.word = b.word AND a.movie_id != b.movie_id
    GROUP BY ALL
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS rank,
       similar_movie_id, similarity
FROM angles
WHERE similarity > 0
QUALIFY rank <= 10
