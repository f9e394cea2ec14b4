SELECT line_no, user_id, movie_id, row_number() OVER (ORDER BY line_no) AS line_position,
       ((line_position - 1) * 5 // count(*) OVER () + 1)::INT AS fold
FROM ratings
