WITH $answers
SELECT answer_id, user_id, movie_id,
       CASE WHEN number IS NULL THEN 'not_a_number' WHEN number = 0 THEN 'unseen'
            WHEN number BETWEEN 1 AND 5 THEN 'accepted' ELSE 'out_of_range' END AS status,
       CASE WHEN status = 'accepted' THEN number END AS rating, (rating >= 4)::INT AS liked
FROM answers
