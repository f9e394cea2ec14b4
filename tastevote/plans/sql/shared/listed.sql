$kept,
listed AS MATERIALIZED (FROM kept SEMI JOIN users USING (user_id) SEMI JOIN movies USING (movie_id))
