WITH $kept,
months AS (
    SELECT movie_id,
           date_trunc('month', make_timestamp(rated_at * 1000000)) AS month,
           count(*) AS n,
           sum(liked) AS n_liked
    FROM kept
    GROUP BY ALL
)
SELECT m.movie_id, strftime(m.month, '%Y-%m') AS rating_month, m.n AS n_ratings, m.n_liked / m.n AS liked_share,
       (sum(m.n) OVER so_far)::BIGINT AS running_ratings,
       sum(m.n_liked) OVER so_far / running_ratings AS running_liked_share,
       liked_share - previous.n_liked / previous.n AS share_change
FROM months m
LEFT JOIN months previous ON previous.movie_id = m.movie_id AND previous.month = m.month - INTERVAL 1 MONTH
WINDOW so_far AS (PARTITION BY m.movie_id ORDER BY m.month)
