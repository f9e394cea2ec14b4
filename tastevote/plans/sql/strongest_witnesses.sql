WITH $split,
asked AS (SELECT DISTINCT user_id, movie_id FROM score_requests),
agreement AS (
    SELECT own.user_id, other.user_id AS witness_id, count(*) AS n_shared,
           count(*) FILTER (own.liked = other.liked) AS n_agree
    FROM (FROM train SEMI JOIN asked USING (user_id)) own JOIN train other USING (movie_id)
    WHERE own.user_id != other.user_id
    GROUP BY ALL
),
ranked AS (
    SELECT row_number() OVER (PARTITION BY asked.user_id, asked.movie_id ORDER BY n_agree DESC, witness_id)::INT AS rank,
           asked.user_id, asked.movie_id, witness_id, n_shared, n_agree, vote.liked AS witness_liked
    FROM asked
    JOIN agreement ON agreement.user_id = asked.user_id AND n_agree > 0
    JOIN train vote ON vote.user_id = witness_id AND vote.movie_id = asked.movie_id
    QUALIFY rank <= 5
)
SELECT request_id, ranked.* FROM score_requests JOIN ranked USING (user_id, movie_id)
