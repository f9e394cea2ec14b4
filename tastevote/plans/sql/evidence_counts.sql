WITH $others
SELECT user_id, movie_id, history_movie_id, history_liked, count(*) AS n_shared,
       count(*) FILTER (agrees) AS n_agree,
       count(*) FILTER (agrees AND other_liked = 1) AS n_high,
       count(*) FILTER (agrees AND other_liked = 0) AS n_low
FROM others
GROUP BY ALL
