WITH $merged
SELECT user_id, movie_id, m.rating, m.rated_at, m.liked,
       CASE WHEN line_no IS NULL THEN 'inserted' WHEN is_event THEN 'updated' ELSE 'unchanged' END AS change_type
FROM merged m LEFT JOIN kept USING (user_id, movie_id)
